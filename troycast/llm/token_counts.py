"""Count tokens with a cache to avoid re-encoding a text with the same tokenizer.

The cache is a Parquet table that maps a text's SHA-256 digest to its token count, partitioned by
tokenizer version. Each run joins its document digests to the cache, encodes one copy of each
uncached text and appends the new counts. Repeated or concurrent appends only add harmless
duplicate rows.

Text is normalized only in ways that cannot change a count: null becomes an empty string, and invalid
UTF-8 bytes become the replacement character, as they would for the tokenizer.

Edge cases: null and empty texts have zero bytes and zero tokens. Long texts are never truncated.
Every input row gets a result, even with a duplicate or null ``doc_id``. Other columns are ignored,
and empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troycast.llm.arrays import slice_text_batches
from troycast.llm.staging import materialize, staging, write_table
from troycast.llm.vocabulary import Vocabulary
from troycast.operators.frames import derive, project, summarize
from troycast.operators.joins import salted_join
from troycast.sources.folders import exists

_COUNTS_SCHEMA = "digest binary, n_tokens bigint"
# Larger batches contain more repeated words, so they benefit more from word deduplication.
_COUNT_BYTES = 16 << 20


class TokenCountCache:
    """Cache of token counts for one tokenizer, stored under ``cache_dir``."""

    def __init__(
        self, spark: SparkSession, cache_dir: str, vocabulary: Vocabulary
    ) -> None:
        self.spark = spark
        self.vocabulary = vocabulary
        self.path = f"{cache_dir}/tokenizer={vocabulary.version}"

    def stored(self) -> DataFrame:
        """Read the current cache entries: ``digest`` and ``n_tokens``."""
        paths = [self.path] if exists(self.spark, self.path) else []
        return self.spark.read.schema(_COUNTS_SCHEMA).parquet(*paths)

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every document."""
        texts = project(docs, "doc_id", text="make_valid_utf8(coalesce(text, ''))")
        texts = derive(texts, digest="unhex(sha2(text, 256))")
        digests = project(
            texts, "doc_id", "digest", n_bytes="bigint(octet_length(text))"
        )
        digests = materialize(digests, "text-digests")
        self._add_misses(texts, digests)
        counts = self.stored().dropDuplicates(["digest"])
        joined = salted_join(digests, counts, ["digest"], "doc_id")
        return joined.select("doc_id", "n_bytes", "n_tokens")

    def _add_misses(self, texts: DataFrame, digests: DataFrame) -> None:
        """Append counts for cache misses, fetching each text by its smallest id to avoid skew."""
        min_doc_ids = summarize(digests, ["digest"], doc_id="min(doc_id)")
        with staging(self.spark, "token-misses") as stage:
            misses = stage(min_doc_ids.join(self.stored(), "digest", "left_anti"))
            if misses.isEmpty():
                return
            join_condition = F.expr(
                "doc.digest = miss.digest AND doc.doc_id <=> miss.doc_id"
            )
            uncached_texts = texts.alias("doc").join(
                misses.alias("miss"), join_condition, "left_semi"
            )
            write_table(
                self._encode(uncached_texts).dropDuplicates(["digest"]),
                self.path,
                "append",
            )

    def _encode(self, texts: DataFrame) -> DataFrame:
        vocabulary = self.vocabulary

        def count_batch_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            count_fn = None
            for batch in slice_text_batches(batches, max_bytes=_COUNT_BYTES):
                count_fn = count_fn or vocabulary.counter()
                yield pa.record_batch(
                    {"digest": batch["digest"], "n_tokens": count_fn(batch["text"])}
                )

        return texts.select("digest", "text").mapInArrow(
            count_batch_tokens, _COUNTS_SCHEMA
        )
