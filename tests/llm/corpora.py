"""Helpers for building small synthetic test corpora."""

import math
import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df

DOCS_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

# Column names and aliases that the operators use internally.
CONFLICTING_COLUMNS = """
    doc found text_hash start stop spans words size lot twin draws salt shard digest node copy no
    dropped lines pieces gap id hash content payload n_hit n_words n_covered first label""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\x0b\x0c",
    "one",
    "\x00",
    "É é ß 😀 İ ΟΔΟΣ.Σ",
]
INVALID_VECTORS = [
    None,
    *([value, 9.0, 9.0] for value in (None, math.nan, math.inf, -math.inf)),
]


def random_words(seed, n_words, vocab_size=5000):
    """Return a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def replace_random_words(words, seed, n_edits):
    """Return a copy of ``words`` with new words at ``n_edits`` random positions."""
    edited = list(words)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        edited[position] = f"e{seed}x{position}"
    return edited


def numbered(texts, seed=0):
    """Return ``(id, text)`` rows with unique random ids unrelated to the input order."""
    ids = random.Random(seed).sample(range(-5, 3 * len(texts)), len(texts))
    return list(
        zip(ids, (" ".join(text) if isinstance(text, list) else text for text in texts))
    )


def documents(spark, rows, schema=DOCS_SCHEMA):
    """Build a three-partition DataFrame with extra columns to expose name collisions."""
    df = make_df(spark, schema, rows).repartition(3)
    extra_columns = [
        f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns, "map(1, 2) AS `odd.name`")


def check_passthrough_and_collect(result_df, source_df, *columns):
    """Assert that the extra columns are preserved, then return ``columns`` as sorted rows."""
    assert result_df.columns[: len(source_df.columns)] == source_df.columns
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def write_corpus(data_dir, **tables):
    """Write the corpus tables to Parquet from rows; omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def run_duckdb_query(query, data_dir):
    """Run a DuckDB query on the embeddings in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        return connection.sql(query).to_arrow_table()


def quantized_dot_product(left, right, scale):
    """Quantize two vectors and return their dot product using arbitrary-precision integers."""
    return sum(
        math.floor(scale * a) * math.floor(scale * b) for a, b in zip(left, right)
    )
