"""Five-stage pipeline that turns raw documents into a training mix, writing each stage to Parquet.

Every stage takes a SparkSession, the previous stage's output, and the directory containing the
other tables. All but the last preserve their input columns, including any extra ones. See each
operator's module for how it handles nulls, duplicate rows, long texts and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from troycast.llm.decontamination import drop_contaminated, find_benchmark_matches
from troycast.llm.jaccard import (
    deduplicate_by_component,
    find_near_duplicate_components,
)
from troycast.llm.jobs import train_quality_model, find_repeated_lines, training_mix
from troycast.llm.lines import drop_lines
from troycast.llm.quality import keep_good_quality
from troycast.llm.staging import materialize, staging
from troycast.llm.tables import read_corpus
from troycast.operators.frames import derive


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least 0.7 with a classifier trained on the ``labels`` table.

    The classifier only detects the kinds of low-quality text present in the labels. Null or blank
    text has no n-grams and gets the model's base score, so it is usually kept. If there are no
    labels, all documents are kept.
    """
    return keep_good_quality(docs, train_quality_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the one with the largest id.

    No rows are dropped, even if all their lines are removed, and null text stays null. If the
    ``n_chars`` column exists, it is recomputed from the remaining text.
    """
    deduped_df = drop_lines(docs, find_repeated_lines(docs))
    return (
        derive(deduped_df, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Texts without words never match other documents. Duplicate rows are kept only once.
    """
    return deduplicate_by_component(docs, find_near_duplicate_components(docs))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match text in the ``benchmark`` table.

    All other rows, including those without text, pass through unchanged.
    """
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def mix_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents, some twice, up to each source's target and add ``epoch`` and ``position``.

    Sorting by ``position`` gives the training order. Texts without words are never sampled.
    """
    return training_mix(docs).documents()


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("source_mixing", mix_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (_, mix) = STAGES
    with staging(spark, "corpus-stages") as stage:
        for _, clean in cleaning_stages:
            docs = stage(clean(spark, docs, sf_dir))
        return materialize(mix(spark, docs, sf_dir), "training-mix")
