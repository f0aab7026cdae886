"""Job that incrementally ingests new downloads into the panel and the training table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from troycast.domain import INSTRUMENT_KEY, INSTRUMENT_MONTH_KEY, PRICE, SERIES_KEY
from troycast.functions.sql import literal
from troycast.operators.changes import IS_DELETION, find_changes
from troycast.operators.features import FEATURES, assign_splits, feature_table
from troycast.operators.frames import cached, derive, run_concurrently
from troycast.operators.joins import Lookup
from troycast.operators.panel import assemble_panel
from troycast.plans.downloads import quarantine
from troycast.plans.inputs import TrackedFeeds
from troycast.plans.panels import PANEL_SCHEMA
from troycast.plans.stores import ObservationStore, QuoteStore
from troycast.session import SHUFFLE_CLEANUP_CONF, overridden
from troycast.sources import downloads
from troycast.sources.bucketed import Layout, read_bucketed, write_bucketed
from troycast.sources.folders import scratch_folder
from troycast.sources.keyed_table import KeyedTable
from troycast.sources.ledger import DownloadLog, TrackedTable
from troycast.sources.outputs import JobOutput
from troycast.sources.tables import double_fields, read_catalog, read_table

TRAINING_SCHEMA = f"""
    instrument_id bigint, month_start date, split_name string, {double_fields(PRICE, *FEATURES)},
    last_batch int"""

# Each instrument has few months, so rows bucketed by instrument can be joined without a shuffle.
_BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def follow_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest downloads that arrived since the last run into the panel and the training table.

    Both tables are initialized from the raw feeds and also track changes to them. The latest
    delivery for each day wins, regardless of arrival order. Each run with new data is one batch, and
    ``last_batch`` is the latest batch to insert or update a row, or 0 for the initial load. A run
    with no new data writes nothing, and an interrupted run is safe to retry.
    """
    processor = IncrementalDownloadProcessor(
        JobOutput(spark, "follow_downloads", out_dir), data_dir
    )
    landed_files = (
        read_table(spark, data_dir, name) for name in ("quote_files", "indicator_files")
    )
    processor.take_in(*landed_files)
    return processor.training.read()


class IncrementalDownloadProcessor:
    """Incrementally maintain the ``current_panel`` and ``training_table`` tables.

    A batch is a sequence of upserts, and its files are logged as processed only after the last one.
    Affected instruments are derived from those files rather than from the written output, so batches
    are idempotent: retrying after an interruption at any point produces the same tables.
    """

    def __init__(self, output: JobOutput, data_dir: str) -> None:
        spark, self.output = output.spark, output
        self.log = DownloadLog(spark, output.path("taken_files"))
        self.panel = KeyedTable(
            spark, output.path("current_panel"), INSTRUMENT_MONTH_KEY, PANEL_SCHEMA
        )
        self.training = KeyedTable(
            spark, output.path("training_table"), INSTRUMENT_MONTH_KEY, TRAINING_SCHEMA
        )
        instruments_version = (self.training.note() or {}).get("instruments")
        with overridden(spark, SHUFFLE_CLEANUP_CONF):
            self.quotes, self.observations, instruments = run_concurrently(
                spark,
                partial(QuoteStore, output, data_dir),
                partial(ObservationStore, output, data_dir),
                partial(
                    TrackedTable,
                    output,
                    data_dir,
                    "instruments",
                    INSTRUMENT_KEY,
                    instruments_version,
                ),
            )
        catalog = read_catalog(spark, data_dir)
        self.feeds = TrackedFeeds(
            self.quotes.feed, self.observations.feed, instruments, catalog
        )
        if not self.training.exists():
            quote_aggregates = self.quotes.tallies()
            daily_observations = self.observations.table.read()
            with overridden(spark, SHUFFLE_CLEANUP_CONF):
                panel = assemble_panel(
                    quote_aggregates, daily_observations, instruments.rows, catalog
                )
                self.panel.replace(panel, self.feeds.versions())
                initial_rows = derive(
                    _build_training_rows(self.panel.read()), last_batch="0"
                )
                self.training.replace(initial_rows, self.feeds.versions())

    def take_in(self, quote_files: DataFrame, indicator_files: DataFrame) -> None:
        """Process new files and any changes to the other inputs as a single batch."""
        affected_per_feed = run_concurrently(
            self.output.spark,
            partial(self._take_quotes, quote_files),
            partial(self._take_observations, indicator_files),
        )
        affected = [
            instruments for instruments in affected_per_feed if instruments is not None
        ]
        for table in (self.panel, self.training):
            if table.note() != self.feeds.versions():
                affected.append(self.feeds.affected_since(table.note()))
        if affected:
            instruments = Lookup(reduce(DataFrame.union, affected).distinct())
            self._update(instruments)
            self.output.report(
                batch_no=self.log.batch_no, instruments=instruments.row_count
            )
            self.log.record()

    def _take_quotes(self, landed_files: DataFrame) -> DataFrame | None:
        if (new_files := self.log.unseen("quote_files", landed_files)) is None:
            return None
        lines = downloads.quote_lines(new_files)
        affected_months = self._store(
            "quote_files", lines, downloads.QUOTE_LINE, self.quotes.take_in
        )
        return affected_months.select(*INSTRUMENT_KEY)

    def _take_observations(self, landed_files: DataFrame) -> DataFrame | None:
        if (new_files := self.log.unseen("indicator_files", landed_files)) is None:
            return None
        lines = downloads.indicator_lines(new_files, self.feeds.catalog)
        ingest = self.observations.take_in
        affected_markets = self._store(
            "indicator_files", lines, downloads.INDICATOR_LINE, ingest
        )
        return self.feeds.in_markets(affected_markets)

    def _store(
        self,
        table_name: str,
        lines: DataFrame,
        columns: Sequence[str],
        ingest: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Quarantine rejected lines and ingest valid ones, caching to avoid parsing twice."""
        with cached(
            lines.select(*columns, "delivered_at", "reject_reason", "line_text")
        ) as parsed:
            quarantine(
                self.output, table_name, parsed, section=f"{table_name}_quarantined"
            )
            return ingest(downloads.loaded(parsed))

    def _update(self, affected: Lookup) -> None:
        """Rebuild and validate the affected instruments, and merge the changed rows.

        The temporary panel and shuffle files are deleted after each batch to limit disk usage.
        """
        spark = self.output.spark

        def merge_changes(table: KeyedTable, recomputed: DataFrame) -> None:
            changes = find_changes(
                table.rows_of(affected), recomputed, INSTRUMENT_MONTH_KEY
            )
            with_batch_no = derive(changes, last_batch=literal(self.log.batch_no))
            table.merge(
                with_batch_no, delete_when=IS_DELETION, note=self.feeds.versions()
            )

        with overridden(spark, SHUFFLE_CLEANUP_CONF), scratch_folder(
            spark, "rebuilt-panel"
        ) as temp_dir:
            rebuilt = self._panel_of(affected).drop("measures")
            layout = Layout.by(spark, INSTRUMENT_KEY, ["month_start"])
            write_bucketed(layout.deal(rebuilt), f"{temp_dir}/panel", layout)
            panel = read_bucketed(spark, f"{temp_dir}/panel", rebuilt.schema)
            with overridden(spark, _BUCKETED_JOIN_CONF):
                run_concurrently(
                    spark,
                    partial(merge_changes, self.panel, panel),
                    partial(merge_changes, self.training, _build_training_rows(panel)),
                )

    def _panel_of(self, affected: Lookup) -> DataFrame:
        instruments = affected.restrict(self.feeds.instruments.rows, *INSTRUMENT_KEY)
        series_name_expr = (
            f"explode({literal(list(self.feeds.catalog))}::array<string>)"
        )
        series = derive(
            instruments.select("market_id").distinct(), series_name=series_name_expr
        )
        daily_observations = self.observations.table.rows_of(Lookup(series, SERIES_KEY))
        return assemble_panel(
            self.quotes.tallies(affected.table),
            daily_observations,
            instruments,
            self.feeds.catalog,
        )


def _build_training_rows(panel: DataFrame) -> DataFrame:
    return assign_splits(feature_table(panel.filter("accepted")))
