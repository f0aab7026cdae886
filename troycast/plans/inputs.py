"""Input loaders shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from troycast.domain import INSTRUMENT_KEY
from troycast.models.registry import Registry, Release
from troycast.operators import indicators, quotes
from troycast.operators.features import assign_splits, feature_table
from troycast.operators.joins import Lookup
from troycast.operators.panel import assemble_panel, deduplicate_by_month
from troycast.sources.ledger import TrackedTable
from troycast.sources.tables import Catalog, read_catalog, read_table


@dataclass(frozen=True)
class Feeds:
    """Raw quotes and observations, with the reference data needed to align them."""

    quotes: DataFrame
    observations: DataFrame
    instruments: DataFrame
    catalog: Catalog

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Feeds:
        """Read the feeds from a directory of input tables."""
        return cls(
            read_table(spark, data_dir, "price_quotes"),
            read_table(spark, data_dir, "indicator_obs"),
            read_table(spark, data_dir, "instruments"),
            read_catalog(spark, data_dir),
        )

    def tallies(self) -> DataFrame:
        """Aggregate the repaired quotes by instrument and month."""
        return quotes.aggregate_quotes_by_month(self.quotes)

    def days(self) -> DataFrame:
        """Deduplicate observations, keeping the first per series and day."""
        return indicators.deduplicate_by_day(self.observations)

    def panel(self, keep_cohorts: bool = False) -> DataFrame:
        """Build the dense, quality-checked monthly panel for every instrument."""
        inputs = self.tallies(), self.days(), self.instruments, self.catalog
        return assemble_panel(*inputs, keep_cohorts=keep_cohorts)


@dataclass(frozen=True)
class TrackedFeeds:
    """Panel inputs that track their changes since the panel was last written."""

    quotes: TrackedTable
    observations: TrackedTable
    instruments: TrackedTable
    catalog: Catalog

    def versions(self) -> dict[str, Any]:
        """Return the input versions to record with a panel, for use by ``affected_since``."""
        return {
            "price_quotes": self.quotes.version,
            "indicator_obs": self.observations.version,
            "instruments": self.instruments.version,
            "frequencies": {
                name: info.frequency for name, info in self.catalog.items()
            },
        }

    def affected_since(self, previous_versions: Mapping[str, Any]) -> DataFrame:
        """Return the instruments whose quotes, market or market indicators have changed."""
        same_frequencies = (
            previous_versions.get("frequencies") == self.versions()["frequencies"]
        )
        indicator_changes_df = self.observations.changed_since(
            previous_versions.get("indicator_obs")
        )
        market_affected_df = (
            self.in_markets(indicator_changes_df)
            if same_frequencies
            else self.instruments.rows
        )
        quote_changes_df = self.quotes.changed_since(
            previous_versions.get("price_quotes")
        )
        instrument_changes_df = self.instruments.changed_since(
            previous_versions.get("instruments")
        )
        return (
            quote_changes_df.union(instrument_changes_df)
            .union(market_affected_df.select(*INSTRUMENT_KEY))
            .distinct()
        )

    def in_markets(self, df: DataFrame) -> DataFrame:
        """Return the instruments whose ``market_id`` appears in ``df``."""
        return (
            _build_market_lookup(df)
            .restrict(self.instruments.rows, *INSTRUMENT_KEY)
            .select(*INSTRUMENT_KEY)
        )

    def whole(self) -> Feeds:
        """Return the unfiltered feeds."""
        return Feeds(
            self.quotes.rows,
            self.observations.rows,
            self.instruments.rows,
            self.catalog,
        )

    def about(self, instruments: Lookup) -> Feeds:
        """Filter the feeds to the given instruments' quotes and their markets' observations."""
        instruments_df = instruments.restrict(self.instruments.rows, *INSTRUMENT_KEY)
        quotes_df = self.quotes.rows_of(instruments, "quote_id")
        observations_df = self.observations.rows_of(
            _build_market_lookup(instruments_df), "obs_id"
        )
        return Feeds(quotes_df, observations_df, instruments_df, self.catalog)


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored panels, deduplicated to one row per instrument and month."""
    return deduplicate_by_month(read_table(spark, data_dir, "stored_panels"))


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature rows from the stored panels and assign each a ``split_name``."""
    return assign_splits(feature_table(load_panel(spark, data_dir)))


def load_live_release(spark: SparkSession, data_dir: str) -> Release:
    """Load the live models from the registry."""
    return Registry.read(spark, data_dir).load_live()


def _build_market_lookup(df: DataFrame) -> Lookup:
    return Lookup(df.select("market_id").distinct(), ["market_id"])
