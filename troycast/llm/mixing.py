"""Mix sources to target weights by weighted fair queueing.

The documents of each source are shuffled and queued, once per epoch. A sample's virtual finish time
is its source's cumulative word count, including the sample, divided by the source's target. Samples
are sorted by finish time and truncated at the word budget. Every source then ends up within about
one document of its target, and every prefix of the mix has the target proportions.

Both orderings use range partitioning with running totals, with deterministic range boundaries. No
task holds a whole source, retries produce the same rows, and only built-in expressions are used.

Edge cases: a null or blank text has size 0 and is never sampled. A null ``source`` is treated as a
regular source. Every row is a separate document, even if duplicated or with a null ``doc_id``.
Documents are never truncated. Ties in finish time are broken by source order. Empty input returns
no rows. Other columns pass through, but are replaced if they share a name with an output column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troycast.functions.sql import CUMULATIVE_FRAME, over
from troycast.llm.documents import replace_columns, word_count
from troycast.llm.partitioning import estimate_shard_count
from troycast.llm.staging import Stage, materialize, staging
from troycast.operators.frames import derive, project, summarize

WeightFunction = Callable[[DataFrame], DataFrame]

# Weights are configuration, so the table of sources must stay small enough to sort and broadcast.
MAX_SOURCE_BYTES = 64 << 20
RANGE_ROWS = 1 << 17

_SOURCE_ORDER = "source ASC NULLS LAST"
_ROW_KEY = ("lot", "doc_id", "twin")


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get 0 and are excluded from the mix."""
    map_args = [
        F.lit(x)
        for name, w in weights.items()
        if name is not None
        for x in (name, float(w))
    ]
    lookup = F.try_element_at(
        F.create_map(*map_args).cast("map<string, double>"), F.col("source")
    )
    weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(lookup)
    return lambda sources: sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    array_expr = f"array({', '.join(f'double({weight})' for weight in weights)})"
    return lambda sources: derive(
        sources, weight=f"{array_expr}[source_no % {len(weights)}]"
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``queue`` has one narrow row per document, ``draws`` one per sample."""

    docs: DataFrame
    seed: int
    queue: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each document's size, source size, source target and sampled words (``taken``)."""
        sampled_words = summarize(self.draws, _ROW_KEY, taken="sum(size)").alias(
            "found"
        )
        join_condition = F.expr(
            " AND ".join(f"doc.{name} <=> found.{name}" for name in _ROW_KEY)
        )
        joined = self.queue.alias("doc").join(sampled_words, join_condition, "left")
        columns = ["doc_id", "size", "source_size", "target"]
        return replace_columns(
            joined, columns, taken="coalesce(taken, 0)", source="source"
        )

    def documents(self) -> DataFrame:
        """Return one document per sample, with its ``epoch`` and word offset (``position``)."""
        samples_expr = "collect_list(struct(twin, epoch, position))"
        samples = summarize(self.draws, ["lot", "doc_id"], draws=samples_expr).alias(
            "found"
        )
        shuffle_key = _shuffle_key(self.seed, "doc.")
        join_condition = F.expr(
            f"{shuffle_key} = found.lot AND doc.doc_id <=> found.doc_id"
        )
        joined = self.docs.alias("doc").join(samples, join_condition)
        df = joined.selectExpr("struct(doc.*) AS doc", "found.*")
        # Duplicate rows match the same samples, so number them to assign each sample to one row.
        if not self.queue.filter("twin > 1").isEmpty():
            row_number = f"row_number() {over(['lot', 'doc_id'], 'to_json(doc)')}"
            df = derive(
                derive(df, no=row_number), draws="filter(draws, draw -> draw.twin = no)"
            )
        exploded = project(df, "doc", draw="explode(draws)")
        return replace_columns(
            exploded, self.docs.columns, epoch="draw.epoch", position="draw.position"
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of ``budget_share`` times the total word count of ``docs``.

    ``docs`` must also have a ``source`` column. Each source is capped at ``max_epochs`` times its
    size, and any shortfall is redistributed to the other sources.
    """
    spark = docs.sparkSession
    with staging(spark, "mix-planning") as stage:
        doc_sizes = project(
            docs,
            "doc_id",
            source="string(source)",
            size=word_count("text"),
            lot=_shuffle_key(seed),
        )
        doc_sizes = stage(doc_sizes)
        sources = stage(
            summarize(doc_sizes, ["source"], source_size="sum(size)", n_docs="count(*)")
        )
        totals = summarize(
            sources,
            [],
            words="coalesce(sum(source_size), 0)",
            docs="sum(n_docs)",
            bytes="coalesce(sum(64 + octet_length(coalesce(source, ''))), 0)",
        ).first()
        if totals.bytes > MAX_SOURCE_BYTES:
            raise ValueError("too many sources to weigh one by one; group them first")
        numbered = derive(
            sources, source_no=f"row_number() {over([], _SOURCE_ORDER)} - 1"
        )
        targets = stage(
            compute_source_targets(
                weight_fn(numbered), budget_share * totals.words, max_epochs
            )
        )
        num_ranges = 8 * estimate_shard_count(spark, totals.docs, 8 * RANGE_ROWS)
        queue = materialize(
            _add_cumulative_words(doc_sizes, targets, num_ranges, stage), "mix-queue"
        )
        samples = _assign_sample_positions(queue, max_epochs, num_ranges, stage)
        within_budget = samples.filter(
            f"position + size <= {int(budget_share * totals.words)}"
        )
        return MixPlan(docs, seed, queue, materialize(within_budget, "mix-draws"))


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by ``weight``, redistributing any excess over a source's capacity.

    Uses water-filling: sources are exhausted in order of capacity per unit weight. Each prefix of
    exhausted sources leaves the rest a level of words per unit weight, and the true level is the
    maximum over all prefixes.
    """
    with_supply = derive(
        sources, supply=f"double({max_epochs} * source_size) * int(weight > 0)"
    )
    order_by = "try_divide(supply, weight), source_no"
    allocated = f"sum(supply) {over([], order_by, CUMULATIVE_FRAME)} - supply"
    remaining_weight = f"sum(weight) {over([], order_by, 'ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING')}"
    levels = derive(
        with_supply,
        level=f"try_divide({budget!r}D - ({allocated}), {remaining_weight})",
    )
    target = "least(supply, weight * max(level) OVER ())"
    return project(levels, "source", "source_no", "source_size", target=target)


def _shuffle_key(seed: int, prefix: str = "") -> str:
    """Return SQL for a deterministic shuffle key that depends only on the document and the seed."""
    return f"xxhash64({seed}, {prefix}doc_id, xxhash64({prefix}source), xxhash64({prefix}text))"


def _add_cumulative_words(
    doc_sizes: DataFrame, targets: DataFrame, num_ranges: int, stage: Stage
) -> DataFrame:
    """Add ``queued``, the inclusive cumulative word count per source in shuffled order."""
    target_lookup = F.broadcast(targets.withColumnRenamed("source", "named"))
    joined = doc_sizes.join(target_lookup, F.expr("source <=> named")).drop("named")
    # A source needs no more ranges than it has documents, which keeps the range table small.
    source_ranges = f"least({num_ranges}, 1 + source_size DIV 1024)"
    partitioned = derive(
        joined, part=f"floor((lot / pow(2, 64) + 0.5) * {source_ranges})"
    )
    queued = _add_running_total(
        partitioned, ["source_no"], "lot, doc_id", "queued", num_ranges, stage
    )
    duplicate_rank = (
        f"row_number() {over(['source_no', 'part', 'lot', 'doc_id'], 'queued')}"
    )
    return derive(queued, twin=duplicate_rank).drop("part")


def _assign_sample_positions(
    queue: DataFrame, max_epochs: int, num_ranges: int, stage: Stage
) -> DataFrame:
    """Return every candidate sample with its ``position``, the word offset in finish time order."""
    eligible = queue.filter("size > 0 AND target > 0")
    samples = derive(eligible, epoch=f"explode(sequence(0, {max_epochs - 1}))")
    with_finish = derive(samples, finish="(epoch * source_size + queued) / target")
    # Ranges are uniform up to time 1, when all targets are met, then widen to limit their number.
    range_id = f"floor(if(finish <= 1, finish, 1 + ln(finish)) * {num_ranges})"
    partitioned = project(
        with_finish, *_ROW_KEY, "source_no", "size", "epoch", "finish", part=range_id
    )
    with_totals = _add_running_total(
        partitioned, [], "finish, source_no", "spent", num_ranges, stage
    )
    return project(with_totals, *_ROW_KEY, "size", "epoch", position="spent - size")


def _add_running_total(
    df: DataFrame,
    keys: list[str],
    order_by: str,
    output_col: str,
    num_ranges: int,
    stage: Stage,
) -> DataFrame:
    """Add a running total of ``size`` per key. ``part`` must number the ranges of ``order_by``.

    Range totals are accumulated in two levels, so that no task processes more than about
    ``sqrt(num_ranges)`` of a key's ranges.
    """
    totals = summarize(df, [*keys, "part"], size="sum(size)")
    ranges = derive(totals, bundle=f"part DIV {math.isqrt(num_ranges)}")
    group_keys = [*keys, "bundle"]
    group_offsets = project(
        summarize(ranges, group_keys, size="sum(size)"),
        *group_keys,
        before_bundle=f"sum(size) {over(keys, 'bundle', CUMULATIVE_FRAME)} - size",
    )
    offset_expr = (
        f"before_bundle + sum(size) {over(group_keys, 'part', CUMULATIVE_FRAME)} - size"
    )
    range_offsets = stage(
        project(
            ranges.join(group_offsets, group_keys), *keys, "part", before=offset_expr
        )
    )
    with_offsets = df.join(range_offsets, [*keys, "part"])
    local_total = f"sum(size) {over([*keys, 'part'], order_by, CUMULATIVE_FRAME)}"
    return derive(with_offsets, **{output_col: f"before + {local_total}"}).drop(
        "before"
    )
