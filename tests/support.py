"""Test helpers for building small tables, running reference SQL and comparing results."""

import json
import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from troycast import crosscheck
from troycast.sources.tables import SCHEMAS

NAN = float("nan")
ARRIVAL_TIMESTAMP = datetime(2020, 1, 1)


def month(offset, year=2020):
    """Return the first day of the month ``offset`` months after January of ``year``."""
    return date(year + offset // 12, offset % 12 + 1, 1)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Dicts may omit null columns.

    Requires an active Spark session.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(output_dir, **tables):
    """Write the input tables as Parquet from the given rows. Omitted tables are written empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_stored_panels(panel):
    """Convert a computed panel to an Arrow table with the ``stored_panels`` schema."""
    rows = [row | {"row_id": row_id} for row_id, row in enumerate(to_records(panel))]
    return make_arrow_table(SCHEMAS["stored_panels"], rows)


def evaluate(spark, expression, schema, rows):
    """Evaluate a SQL expression for each row. Single-column rows may be given as scalars."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in make_df(spark, schema, tuples).selectExpr(expression).collect()
    ]


def column(result, name, order="month_start"):
    return [row[name] for row in sorted(to_records(result), key=lambda row: row[order])]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_job_report(out_dir, job):
    return json.loads(Path(f"{out_dir}/reports/{job}.json").read_text())


def run_reference_sql(name, data_dir, **overrides):
    """Run a reference query on DuckDB.

    Tables passed in ``overrides`` replace the inputs or intermediate results of the same name.
    """
    with duckdb.connect() as connection:
        for table in SCHEMAS.keys() | overrides.keys():
            if table in overrides:
                connection.register(table, overrides[table])
            else:
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        return connection.sql(crosscheck.statement(name, overrides)).to_arrow_table()


def to_records(result):
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return result.to_pylist(maps_as_pydicts="strict")
    return list(result)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, name, data_dir):
    """Assert that ``df`` matches the named reference query in column order, types and rows."""
    actual = df.toArrow()
    expected = run_reference_sql(name, data_dir)
    assert _get_column_types(actual.schema) == _get_column_types(expected.schema)
    assert_same_rows(actual, expected)


def _get_column_types(schema):
    return [(field.name, field.type.id) for field in schema]


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    exact = [
        repr(v)
        for v in values
        if v is not None and not isinstance(v, float | list | dict)
    ]
    return exact, [round(v, 6) for v in values if isinstance(v, float)]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_is_close(a[key], b[key]) for key in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b
