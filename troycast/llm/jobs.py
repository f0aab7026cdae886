"""Jobs that apply each corpus operator to a full table in a folder and return auditable results.

See each operator's module for its handling of edge cases.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from troycast.functions.sql import is_in, literal
from troycast.llm.decontamination import (
    build_contamination_report,
    find_benchmark_matches,
)
from troycast.llm.documents import split_words
from troycast.llm.impact_search import ImpactIndex
from troycast.llm.jaccard import find_near_duplicate_components
from troycast.llm.lines import LineIndex, drop_lines, line_count
from troycast.llm.mixing import MixPlan, mix_sources, round_robin_weights
from troycast.llm.nbsvm import QualityModel
from troycast.llm.negatives import mine_hard_negatives
from troycast.llm.neighbours import find_nearest_neighbours
from troycast.llm.pii import BASE_KINDS, with_pii_spans
from troycast.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    with_quality_score,
)
from troycast.llm.staging import materialize
from troycast.llm.substrings import remove_duplicate_spans, find_duplicate_spans
from troycast.llm.tables import read_corpus
from troycast.llm.token_counts import TokenCountCache
from troycast.llm.vectors import quantize_vectors
from troycast.llm.vocabulary import Vocabulary
from troycast.llm.warc import (
    get_quarantined_gaps,
    read_archives,
    resolve_revisits,
    write_archives,
)
from troycast.llm.whitening import fit_whitening, compute_identity_error, with_whitened
from troycast.operators.frames import derive, project, summarize
from troycast.sources.folders import make_unique_path, scratch_folder

NEIGHBOURS, QUERY_EVERY = 20, 20
VOCABULARY, TOKEN_LIMIT = "byte_bpe_50k.json", 512
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
ANCHOR_EVERY = 100
RELABEL_EVERY = 7
LABEL_COUNT = 10
COMPONENTS = 32
WHITENING_SCALE = 64
WHITENING_OFFSET = 1_000_000
TOP_SCORES = 10
SEARCH_EVERY = 100
SEARCH_SCALE = 1024

# Hold out a quarter of the documents from training to evaluate the classifier.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in 13-grams shared with benchmark items.

    ``items_sha256`` hashes the ids of the matched items, sorted as strings and joined by commas. A
    document is ``contaminated`` if at least 5% of its words match.
    """
    docs = read_corpus(spark, data_dir)
    matches = find_benchmark_matches(docs, read_corpus(spark, data_dir, "benchmark"))
    return project(
        build_contamination_report(docs, matches),
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's emails, IP addresses, cards and phone numbers, and list all PII spans.

    ``spans`` are formatted as ``kind:start:end`` in code points and joined by commas.
    ``base_sha256`` hashes the spans of the four counted kinds.
    """
    annotated = with_pii_spans(read_corpus(spark, data_dir).select("doc_id", "text"))
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
    )
    base_spans_expr = f"filter(pii, s -> {is_in('s.kind', BASE_KINDS)})"
    return project(
        annotated,
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(pii, s -> s.kind = '{kind}')))"
            for kind in BASE_KINDS
        },
        base_sha256=f"sha2({spans_template.format(base_spans_expr)}, 256)",
        spans=spans_template.format("pii"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.filter(f"vec_id % {QUERY_EVERY} = 0")
    return find_nearest_neighbours(queries, embeddings, NEIGHBOURS)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 512 tokens.

    Reuse the same ``cache_dir`` across runs to tokenize only new texts.
    """
    cache_path = cache_dir or make_unique_path(spark, "token-counts")
    cache = TokenCountCache(
        spark, cache_path, Vocabulary.load(VOCABULARY, tokenizer_dir)
    )
    counts = cache.count_tokens(read_corpus(spark, data_dir))
    return derive(counts, over_limit=f"n_tokens > {TOKEN_LIMIT}")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to the training mix, and its source's target."""
    return training_mix(read_corpus(spark, data_dir)).report()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its component's smallest id (75% similarity, 5-word shingles)."""
    components = find_near_duplicate_components(read_corpus(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to WARC files in a new ``out_dir`` and return the records read back.

    A gap in these archives would mean a lost page, so it fails the job.
    """
    archive_dir = out_dir or make_unique_path(spark, "archives")
    write_archives(
        read_corpus(spark, data_dir, "pages"),
        archive_dir,
        captured_at=datetime.now(UTC),
    )
    entries = materialize(
        read_archives(spark, archive_dir, with_payloads=False), "archive-entries"
    )
    if gap := get_quarantined_gaps(entries).first():
        raise OSError(f"the archives just written are damaged: {gap}")
    pages = resolve_revisits(entries)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; report word counts and a hash of the rest."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    deduplicated = derive(
        remove_duplicate_spans(docs, find_duplicate_spans(docs), with_counts=True),
        kept=split_words("text"),
    )
    return project(
        deduplicated,
        "doc_id",
        n_words="size(kept) + n_removed",
        n_removed="n_removed",
        kept_sha256="sha2(array_join(kept, ' '), 256)",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction at threshold 0.7, and held-out flag."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return project(
        with_quality_score(docs, train_quality_model(spark, data_dir)),
        "doc_id",
        held_out=IS_HELD_OUT,
        score="score",
        predicted=f"int(score >= {MIN_QUALITY_SCORE}D)",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in 3+ documents; report line counts and a hash of the rest."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    deduplicated = drop_lines(docs, find_repeated_lines(docs), with_counts=True)
    digest_expr = "sha2(coalesce(text, ''), 256)"
    return project(
        deduplicated, "doc_id", "n_lines", "n_dropped", kept_sha256=digest_expr
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five hard negatives for each of the five positives of every ``vec_id`` divisible by 100.

    Negatives score 80% to 100% of the positive's score. Every seventh id is reassigned to the next
    label, so that an anchor's negatives include false negatives.
    """
    relabel_expr = (
        f"if(vec_id % {RELABEL_EVERY} = 0, (bigint(label) + 1) % {LABEL_COUNT}, label)"
    )
    embeddings = derive(read_corpus(spark, data_dir, "embeddings"), label=relabel_expr)
    return mine_hard_negatives(
        embeddings.filter(f"vec_id % {ANCHOR_EVERY} = 0"), embeddings
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's ``whitened`` value on each of the top 32 principal components.

    Entries are quantised to the integers x = floor(64 c) + 1,000,000. For n vectors with sum S,
    ``deviation`` is the exact squared norm of n x - S, or null if that overflows 64 bits.
    ``explained`` is the component's explained variance ratio, and ``identity_error`` measures how
    far the output covariance is from the identity matrix.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = materialize(
        quantize_vectors(embeddings, WHITENING_SCALE, offset=WHITENING_OFFSET),
        "grid-vectors",
    )
    model = fit_whitening(vectors, COMPONENTS)
    whitened = with_whitened(vectors, model)
    sums_expr = f"{literal(model.sums)}::array<bigint>"
    centered_expr = f"zip_with(embedding, {sums_expr}, (x, s) -> try_subtract(try_multiply(n, x), s))"
    deviation_expr = f"aggregate({centered_expr}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    with_deviation = derive(
        derive(whitened, n=f"{model.count}L"), deviation=deviation_expr
    )
    return project(
        with_deviation.selectExpr(
            "vec_id", "n", "deviation", "posexplode(whitened) AS (place, value)"
        ),
        "vec_id",
        component="place + 1",
        n="n",
        deviation="deviation",
        whitened="value",
        explained=f"({literal(model.explained.tolist())}::array<double>)[place]",
        identity_error=literal(compute_identity_error(whitened, len(model.variances))),
    )


def top_scoring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten highest-scoring other embeddings for each ``vec_id`` divisible by 100.

    The score is the exact inner product of the vectors quantised to floor(1024 x).
    """
    embeddings = read_corpus(spark, data_dir, "embeddings")
    with scratch_folder(spark, "impact-index") as index_dir:
        index = ImpactIndex.build(embeddings, index_dir, SEARCH_SCALE)
        return index.search(
            embeddings.filter(f"vec_id % {SEARCH_EVERY} = 0"), TOP_SCORES
        )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the ``labels`` table, excluding the held-out set."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return fit_quality_model(read_corpus(spark, data_dir), train_labels)


def find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Find the repeated lines to drop from ``docs``, using a temporary index of those documents."""
    spark = docs.sparkSession
    total_lines = summarize(docs, [], total=f"sum({line_count('text')})").first().total
    with scratch_folder(spark, "line-index") as index_dir:
        index = LineIndex.create(spark, index_dir, expected_lines=total_lines or 0)
        index.insert(docs)
        return index.find_dropped(docs)


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with round-robin source weights 5, 2, 1, a 150% word budget and a 2-epoch cap."""
    return mix_sources(
        docs, round_robin_weights(SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )
