"""Publish retrained models as releases that supersede the registry in the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from troycast.models.registry import Registry, Release
from troycast.operators.frames import derive, summarize
from troycast.sources import folders
from troycast.sources.outputs import write_folder
from troycast.sources.tables import read_table, table_path


class ReleaseStore:
    """Stores published releases in ``folder``, continuing the numbering from ``data_dir``.

    Each release is an immutable folder with ``model_registry``, ``model_nodes`` and
    ``model_scorecards``. It goes live through a final atomic update of the ``live`` pointer, so a
    failure at any earlier point leaves the previous release live.
    """

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder

    def live_folder(self) -> str:
        """Return the folder containing the live release's model tables."""
        pointer = folders.read_latest_version(self.spark, f"{self.folder}/live")
        return self._folder_of(pointer["release_no"]) if pointer else self.data_dir

    def publish(self, release: Release, scorecards_df: DataFrame) -> int:
        """Save models with their scorecards, make them live, and return the release number."""
        base_df, live_df = (
            read_table(self.spark, folder, "model_registry")
            for folder in (self.data_dir, self.live_folder())
        )
        next_id_exprs = {
            name: f"coalesce(max({name}), 0) + 1" for name in ("release_no", "model_id")
        }
        release_no, model_id = summarize(
            base_df.union(live_df), [], **next_id_exprs
        ).first()
        folder = self._folder_of(release_no)
        saved_registry = Registry.of(self.spark, release, release_no, model_id).save(
            folder
        )
        if saved_registry.load_live() != release:
            raise RuntimeError(
                f"the models saved in {folder} differ from the fitted ones"
            )
        run_scorecards_df = derive(scorecards_df, run_no=str(release_no))
        write_folder(run_scorecards_df, table_path(folder, "model_scorecards"))
        folders.write_next_version(
            self.spark, f"{self.folder}/live", {"release_no": release_no}
        )
        return release_no

    def _folder_of(self, release_no: int) -> str:
        return f"{self.folder}/release-{release_no}"
