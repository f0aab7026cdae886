"""Mine hard negatives for contrastive training: rows of other labels that score near a positive.

An anchor's positives are the other rows with its label and the highest inner products. Each
positive defines a score window from a fraction of its score up to that score, so that a negative is
hard but never outscores it, which would suggest mislabelling. Both searches are exact and run on a
``zone_store``, whose zone maps determine the blocks to scan for each window.

Edge cases: rows with a null id, label or vector, or a null or non-finite component, are dropped.
Zero and empty vectors score 0, and only vectors of equal length are compared. Ties go to the
smaller id. Duplicate candidates are kept, but a candidate is never a positive for an anchor with
the same id, and each positive id defines only one window, based on its best score. Anchors are
deduplicated by id, keeping the smallest label and vector. Anchors without positives, empty windows
(such as that of a score below zero) and empty inputs produce no rows. Other columns are ignored.
Scores that could exceed 62 bits raise an error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from troycast.functions.sql import struct_expr
from troycast.llm.index_folder import INITIAL_LOAD, IndexFolder
from troycast.llm.searching import BLOCK_COMPONENTS
from troycast.llm.staging import materialize, write_table
from troycast.llm.vectors import quantize_vectors
from troycast.llm.zone_store import BLOCK_ROWS, BLOCK_SCHEMA, ZoneStore, write_blocks
from troycast.operators.frames import project, summarize
from troycast.sources.folders import scratch_folder

_MAX_LONG_SQL = f"{2**63 - 1}L"


@dataclass(frozen=True)
class MiningSettings:
    """The number of positives per anchor and negatives per positive, and how they are scored.

    Components are quantised as ``floor(scale * x)``. A negative must score between ``low_percent``
    and ``high_percent`` of its positive's score, inclusive.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("at least one positive and one negative must be asked for")


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    settings: MiningSettings = MiningSettings(),
    block_rows: int = BLOCK_ROWS,
    anchor_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with scores and ``rank``.

    Both inputs need ``vec_id``, an integer ``label`` and ``embedding``. Candidates are stored in
    blocks of ``block_rows``, and anchors are broadcast ``anchor_components`` components at a time.
    """
    with scratch_folder(anchors.sparkSession, "candidate-pool") as folder:
        pool = CandidatePool.build(candidates, folder, settings.scale, block_rows)
        return pool.mine(anchors, settings, anchor_components)


class CandidatePool:
    """Candidates persisted in ``folder``, which any session can open, append to and mine.

    Sorting along the space-filling curve is the only step that shuffles the candidates, so it runs
    once and is reused for all subsequent anchors and settings.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._stored = IndexFolder(spark, folder)
        self.scale = self._stored.settings["scale"]

    @classmethod
    def build(
        cls,
        candidates: DataFrame,
        folder: str,
        scale: int = MiningSettings.scale,
        block_rows: int = BLOCK_ROWS,
    ) -> CandidatePool:
        """Store ``vec_id``, ``label`` and ``embedding`` in a new folder."""
        IndexFolder.create(
            candidates.sparkSession, folder, scale=scale, block_rows=block_rows
        )
        pool = cls(candidates.sparkSession, folder)
        pool.add(candidates, INITIAL_LOAD)
        return pool

    def add(self, candidates: DataFrame, load_name: str) -> None:
        """Append candidates as new blocks, unless ``load_name`` already exists."""
        quantized = _quantize_valid_rows(candidates, self.scale)
        block_rows = self._stored.settings["block_rows"]
        self._stored.add(
            load_name, lambda path: write_blocks(quantized, path, block_rows)
        )

    def withdraw(self, load_name: str) -> None:
        """Exclude a load from subsequent mining. ``build`` stores its rows as ``INITIAL_LOAD``."""
        self._stored.withdraw(load_name)

    def mine(
        self,
        anchors: DataFrame,
        settings: MiningSettings = MiningSettings(),
        anchor_components: int = BLOCK_COMPONENTS,
    ) -> DataFrame:
        """Mine all active loads as in ``mine_hard_negatives``. The scale must match the pool's."""
        if settings.scale != self.scale:
            raise ValueError(
                f"the pool has the scale {self.scale}, not {settings.scale}"
            )
        store = ZoneStore(self._stored.read(BLOCK_SCHEMA), anchor_components)
        valid_anchors = _quantize_valid_rows(anchors, self.scale)
        deduplicated = summarize(
            valid_anchors, ["vec_id"], own="min(struct(label, embedding))"
        )
        with scratch_folder(self.spark, "negative-mining") as folder:
            staged_anchors = write_table(
                deduplicated.select("vec_id", "own.*"), f"{folder}/anchors"
            )
            positives = _find_positives(store, staged_anchors, settings, folder)
            return materialize(
                _find_negatives(store, staged_anchors, positives, settings, folder),
                "hard-negatives",
            )


def _find_positives(
    store: ZoneStore, anchors: DataFrame, settings: MiningSettings, folder: str
) -> DataFrame:
    """Find each anchor's positives, searching up from the lower bound given by the zone maps."""
    lower_bounds = store.sure_scores(
        anchors, settings.positives, f"{folder}/sure-scores"
    )
    window = struct_expr(
        tag="0L", low=f"coalesce(sure_score, -{_MAX_LONG_SQL})", high=_MAX_LONG_SQL
    )
    queries = project(
        anchors.join(lower_bounds, "vec_id", "left"),
        *anchors.columns,
        windows=f"array({window})",
    )
    matches = store.search(
        queries, settings.positives, f"{folder}/positives", same_label=True
    )
    positives = matches.withColumnRenamed("vec_id", "positive_id")
    return summarize(
        positives, ["anchor_id", "positive_id"], positive_score="max(score)"
    )


def _find_negatives(
    store: ZoneStore,
    anchors: DataFrame,
    positives: DataFrame,
    settings: MiningSettings,
    folder: str,
) -> DataFrame:
    """Find the top negatives within each positive's score window."""
    window = struct_expr(
        tag="positive_id",
        low=f"bigint(ceil({_percent_of_positive(settings.low_percent)}))",
        high=f"bigint(floor({_percent_of_positive(settings.high_percent)}))",
    )
    anchor_windows = summarize(
        positives, ["anchor_id"], windows=f"collect_list({window})"
    )
    queries = anchors.join(
        anchor_windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id"
    )
    matches = store.search(
        queries, settings.negatives, f"{folder}/negatives", same_label=False
    )
    negatives = matches.withColumnRenamed("tag", "positive_id")
    return project(
        negatives.join(positives, ["anchor_id", "positive_id"]),
        "anchor_id",
        "positive_id",
        "rank",
        negative_id="vec_id",
        positive_score="positive_score",
        negative_score="score",
    )


def _quantize_valid_rows(df: DataFrame, scale: int) -> DataFrame:
    quantized = quantize_vectors(df, scale, "bigint(label) AS label")
    return quantized.filter("isnotnull(vec_id) AND isnotnull(label)")


def _percent_of_positive(percent: int) -> str:
    return f"CAST(positive_score AS DECIMAL(20)) * {percent} / 100"
