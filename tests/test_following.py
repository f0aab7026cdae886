"""Incremental results stay in sync with input files added or removed in any order."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.expected import index_by_instrument_month
from tests.support import (
    make_arrow_table,
    month,
    run_reference_sql,
)
from troycast.plans.features import backfill_derived_values, refresh_feature_table
from troycast.plans.following import follow_downloads
from troycast.sources.tables import SCHEMAS


class LandingZone:
    """A directory of input tables, each a subdirectory where named files are added or removed."""

    def __init__(self, folder):
        self.folder = str(folder)

    def put(self, table, name, rows):
        self.path(table, name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, self.path(table, name))

    def path(self, table, name):
        return Path(self.folder, f"{table}.parquet", f"{name}.parquet")

    def tables(self):
        return {path.stem: pq.read_table(path) for path in Path(self.folder).iterdir()}


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "tables")


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def read_arrow_tables(data_dir, *names):
    return [pq.read_table(f"{data_dir}/{name}.parquet") for name in names]


def land_panel_rows(landing, name, *instrument_ids):
    rows = [
        (instrument_id, instrument_id, month(0), 5.0)
        for instrument_id in instrument_ids
    ]
    landing.put("stored_panels", name, make_arrow_table(SCHEMAS["stored_panels"], rows))


def get_changed_instruments(table, version):
    return {row.instrument_id for row in table.changed_since(version).collect()}


def test_backfill_adds_late_arriving_months_and_preserves_existing_values(
    spark, tiny_dir, landing, out_dir
):
    (rows,) = read_arrow_tables(tiny_dir, "stored_panels")
    landing.put("stored_panels", "first", rows[::2])
    before = index_by_instrument_month(
        backfill_derived_values(spark, landing.folder, out_dir)
    )
    landing.put("stored_panels", "late", rows[1::2])
    after = index_by_instrument_month(
        backfill_derived_values(spark, landing.folder, out_dir)
    )
    rebuilt = index_by_instrument_month(
        run_reference_sql("macro_rate_features", tiny_dir)
    )
    assert after.keys() == rebuilt.keys() > before.keys()
    for key, row in after.items():
        for name in ("cpi_yoy", "yield_spread"):
            existing = before.get(key, {}).get(name)
            assert row[name] == pytest.approx(
                rebuilt[key][name] if existing is None else existing
            )
            assert (name in row["filled"]) == (
                existing is None and row[name] is not None
            )
