"""Train a text quality classifier on labelled documents, and use it to score or filter a corpus.

Executors extract n-gram features from a bounded sample of labelled documents, an ``nbsvm`` model is
fitted to them, and its fixed-size weights are broadcast to score each full text without a shuffle.
Scores depend only on the text.

Edge cases: labels that are null, are neither 0 nor 1, conflict or have no matching document are
excluded from training, and training rows are deduplicated. With only one class, all documents are
assigned that class; with no labels, all documents pass. Null or empty text is scored as having no
n-grams. Rows are scored independently, so duplicate rows and null ids are preserved. Other columns
pass through; an existing column with the same name as an output column is overwritten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troycast.functions.sql import CUMULATIVE_FRAME, over
from troycast.llm import nbsvm
from troycast.llm.arrays import slice_text_batches
from troycast.llm.documents import select_keyed_text
from troycast.llm.nbsvm import (
    QualityModel,
    SvmSettings,
    extract_ngram_features,
    extract_snippets,
)
from troycast.llm.staging import staging
from troycast.operators.frames import derive, project, summarize

MIN_QUALITY_SCORE = 0.7
MAX_SAMPLE_ROWS = 20_000
MAX_SAMPLE_BYTES = 32 << 20


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    settings: SvmSettings = SvmSettings(),
) -> QualityModel:
    """Fit a quality model using ``labels``, which has ``doc_id`` and ``quality`` columns.

    Trains on a seeded random sample of at most ``max_rows`` untruncated labelled documents,
    totalling at most ``max_bytes`` of text. These limits bound memory use during training. Raises
    ``ValueError`` if they are so low that the sample is missing a class present in the labels.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(batches):
            features = zip(
                extract_ngram_features(chunk["text"]),
                extract_ngram_features(extract_snippets(chunk["text"])),
            )
            examples = pa.array(map(list, features), pa.list_(pa.list_(pa.int32())))
            yield chunk.drop_columns("text").append_column("examples", examples)

    texts = derive(
        select_keyed_text(docs), lot=f"xxhash64({settings.seed}, doc_id, text_hash)"
    )
    labelled = _join_labels(texts, labels)
    with staging(docs.sparkSession, "quality-sample") as stage:
        sample = stage(_draw_sample(labelled, max_rows, max_bytes))
        sampled_texts = texts.join(F.broadcast(sample), ["doc_id", "lot"]).select(
            "lot", "is_good", "text"
        )
        schema = "lot bigint, is_good boolean, examples array<array<int>>"
        training_table = (
            sampled_texts.mapInArrow(featurise, schema)
            .dropDuplicates(["lot"])
            .toArrow()
        )
    # The examples are zero-copy views of the collected table, so only one copy is held in memory.
    order = np.argsort(training_table["lot"].to_numpy())
    examples = [
        example.values.to_numpy()
        for row in order
        for example in training_table["examples"][row]
    ]
    is_good = np.array(training_table["is_good"].to_pylist(), bool)[order]
    num_classes = len(set(is_good))
    if num_classes < 2 and num_classes < labelled.select("is_good").distinct().count():
        raise ValueError(
            "the sample lacks a class of the labels; raise max_rows or max_bytes"
        )
    return nbsvm.fit(examples, is_good.repeat(2), settings)


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability that the text has quality 1."""
    return docs.withColumn("score", _build_score_column(docs, model))


def keep_good_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter to documents scoring at least ``min_score``, leaving their columns unchanged."""
    return docs.filter(_build_score_column(docs, model) >= min_score)


def _join_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = summarize(
        labels.filter("int(quality) IN (0, 1)"),
        ["doc_id"],
        is_good="every(int(quality) = 1)",
        is_agreed="min(quality) = max(quality)",
    )
    doc_sizes = project(texts, "doc_id", "lot", bytes="octet_length(text)")
    return doc_sizes.join(doc_labels.filter("is_agreed"), "doc_id")


def _draw_sample(labelled: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    sample = (
        labelled.filter(f"bytes <= {max_bytes}")
        .distinct()
        .orderBy("lot")
        .limit(max_rows)
    )
    running_totals = derive(
        sample, bytes=f"sum(bytes) {over([], 'lot', CUMULATIVE_FRAME)}"
    )
    return running_totals.filter(f"bytes <= {max_bytes}").select(
        "doc_id", "lot", "is_good"
    )


def _build_score_column(docs: DataFrame, model: QualityModel) -> Column:
    # Broadcast plain field values, since executors cannot import the model class to unpickle it.
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_params.value)
        chunks = slice_text_batches([pa.record_batch({"text": texts})])
        scores = [
            local_model.scores(extract_ngram_features(chunk["text"]))
            for chunk in chunks
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score_texts(F.expr("coalesce(text, '')"))
