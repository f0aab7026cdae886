"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

Identical texts are deduplicated, ``shingle_index`` computes signatures from each distinct text's
extended prefix, and texts that share a signature are verified on their full shingle sets. Connected
components need no redundant edges, so a signature's members are first compared with a single
leader, which resolves even a huge group of near-duplicates in linear time. Members still in
different components are then compared pairwise. Texts built from the same boilerplate produce many
false-positive candidates, so a lossless bitmap filter runs before every full set comparison, and in
the pairwise step before the pairs are shuffled.

Words are split on ASCII whitespace, with A to Z lowercased. A text with too few words is a single
shingle. Shingles are compared by 64-bit hashes.

Edge cases: a null or blank text has no shingles and matches nothing, not even another such text.
Texts are never truncated. Every row gets a result. Rows with null ids can form edges, but a
component's id is null only if all its ids are. If rows tie for the smallest id, one is kept. An
empty table returns no rows. Other columns are ignored, or passed through when deduplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from troycast.functions.sql import over, struct_expr
from troycast.llm.components import connected_components
from troycast.llm.documents import DOCUMENT_KEY, select_keyed_text, replace_columns
from troycast.llm.packets import MAX_DIRECT, PacketRouter
from troycast.llm.partitioning import estimate_shard_count, with_group_totals
from troycast.llm.shingle_index import index_texts
from troycast.llm.signatures import BITMAP_WORDS, SimilaritySettings
from troycast.llm.staging import Stage, materialize, staging
from troycast.operators.frames import derive, project, summarize
from troycast.operators.joins import salted_join

BLOCK_BYTES = 12 << 20

# Per-text overhead in bytes, so that very short texts cannot overfill a block.
_TEXT_OVERHEAD = 100
_MAX_LEADER_STEPS = 4
# A signature is hot if its components occupy more than this many of 64 hash buckets.
_HOT_SIGNATURE_THRESHOLD = 40
_SALT_COUNT_EXPR = "1 + members DIV 1024"
_ENTRY_COLUMNS = ("signature", "node", "size", "reach")
_MEMBER_COLUMNS = ("node", "size", "reach", "label")
_PAIR_COLUMNS = ("node", "label", "other", "other_label")


def find_near_duplicate_components(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
    max_direct_blocks: int = MAX_DIRECT,
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``n_shingles``, ``component_id`` and ``is_first`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``is_first`` flags
    its first document. Each task shingles about ``block_bytes`` of text at a time. With more than
    ``max_direct_blocks`` blocks, their counts are routed through relays. Neither setting affects
    the result.
    """
    spark = docs.sparkSession
    texts = derive(select_keyed_text(docs), digest="unhex(sha2(text, 256))")
    with staging(spark, "jaccard-join") as stage:
        members = stage(
            project(texts, *DOCUMENT_KEY, "digest", bytes="octet_length(text)")
        )
        total_bytes = (
            summarize(members, [], bytes=f"sum(bytes + {_TEXT_OVERHEAD})").first().bytes
        )
        router = PacketRouter(
            estimate_shard_count(spark, total_bytes, block_bytes), max_direct_blocks
        )
        index = stage(index_texts(texts, router, similarity))
        roots = _find_component_roots(index, similarity, stage)
        labelled_nodes = _add_component_labels(
            index.select("digest", "node", "size"), roots
        )
        members = stage(salted_join(members, labelled_nodes, ["digest"], "doc_id"))
        first_doc_expr = "min(struct(isnull(doc_id), doc_id, text_hash))"
        with_first_doc = with_group_totals(
            members, ["label"], "doc_id", first=first_doc_expr
        )
        result = project(
            with_first_doc,
            *DOCUMENT_KEY,
            n_shingles="size",
            component_id="if(size = 0, doc_id, first.doc_id)",
            is_first="size = 0 OR (doc_id <=> first.doc_id AND text_hash = first.text_hash)",
        )
        return materialize(result, "near-duplicates")


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the row of ``docs`` with the smallest id in each component, with all its columns."""
    # Non-null join keys let the join and the window share one shuffle of the texts.
    join_keys = {"id": "coalesce(doc_id, 0)", "hash": "xxhash64(doc_id, text_hash)"}
    keyed_docs = project(
        docs, doc="struct(*)", doc_id="bigint(doc_id)", text_hash="xxhash64(text)"
    )
    canonical_keys = project(components.filter("is_first"), **join_keys)
    canonical_docs = project(keyed_docs, "doc", **join_keys).join(
        canonical_keys, list(join_keys), "left_semi"
    )
    ranked = derive(
        canonical_docs,
        copy=f"row_number() {over(list(join_keys), 'xxhash64(string(doc))')}",
    )
    return replace_columns(ranked.filter("copy = 1"), docs.columns)


def _find_component_roots(
    index: DataFrame, similarity: SimilaritySettings, stage: Stage
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller node."""
    explode_expr = "inline(arrays_zip(signatures, reaches)) AS (signature, reach)"
    entries = derive(index.selectExpr("node", "size", explode_expr), label="node")
    roots = project(index.limit(0), "node", root="node")
    unresolved = stage(_find_unresolved_entries(entries))
    bitmaps = index.filter("size(bitmap) > 0").select("node", "size", "bitmap")

    def merge_components(pairs: DataFrame) -> bool:
        nonlocal roots
        edges = stage(_verify(stage(pairs), index, similarity))
        if has_edges := not edges.isEmpty():
            roots = connected_components(edges.union(roots), stage)
        return has_edges

    for _ in range(_MAX_LEADER_STEPS):
        leader_pairs = _join_pair_attributes(
            stage(_build_candidate_pairs(unresolved, "leader")), bitmaps
        )
        if not merge_components(
            leader_pairs.filter(_passes_bitmap_filter(similarity)).select(
                *_PAIR_COLUMNS, "salt"
            )
        ):
            break
        non_leaders = unresolved.filter("node != leader.node").select(*_ENTRY_COLUMNS)
        unresolved = stage(
            _find_unresolved_entries(_add_component_labels(non_leaders, roots))
        )
        if unresolved.filter(f"variety > {_HOT_SIGNATURE_THRESHOLD}").isEmpty():
            break
    if not unresolved.isEmpty():
        merge_components(_find_cross_component_pairs(unresolved, bitmaps, similarity))
    return roots


def _add_component_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return derive(nodes.join(roots, "node", "left"), label="coalesce(root, node)").drop(
        "root"
    )


def _find_unresolved_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that could still merge two components, with per-signature aggregates.

    ``leader`` is the signature's most representative member. ``bulk`` is the component of a random
    member, which is most likely the largest component.
    """
    with_stats = with_group_totals(
        entries,
        ["signature"],
        "node",
        "is_split AND smallest <= farthest",
        is_split="min(label) < max(label)",
        smallest="min(size)",
        farthest="max(reach)",
        members="count(*)",
        variety="bit_count(bit_or(shiftleft(1L, int(pmod(xxhash64(label), 64)))))",
        bulk="min_by(label, xxhash64(signature, node))",
        leader=struct_expr(
            **{name: f"min_by({name}, node)" for name in _MEMBER_COLUMNS}
        ),
    )
    candidates = with_stats.filter("smallest <= reach AND size <= farthest")
    return candidates.select(
        *_ENTRY_COLUMNS, "label", "members", "variety", "bulk", "leader"
    )


def _find_cross_component_pairs(
    entries: DataFrame, bitmaps: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Pair members outside a signature's ``bulk`` component with the rest, salting large groups."""
    salted = derive(entries.join(bitmaps.drop("size"), "node"), salts=_SALT_COUNT_EXPR)
    non_bulk = derive(
        salted.filter("label != bulk"), salt="explode(sequence(0, salts - 1))"
    )
    partners = project(
        salted,
        "signature",
        salt="pmod(xxhash64(node), salts)",
        partner=f"struct({', '.join(_MEMBER_COLUMNS)})",
        other_size="size",
        other_bitmap="bitmap",
    )
    joined = non_bulk.join(partners, ["signature", "salt"])
    one_way_pairs = joined.filter("partner.label = bulk OR label < partner.label")
    return _build_candidate_pairs(
        one_way_pairs.filter(_passes_bitmap_filter(similarity)), "partner"
    )


def _build_candidate_pairs(entries: DataFrame, partner: str) -> DataFrame:
    """Return the distinct cross-component (entry, partner) pairs that pass the size filter.

    Pairs from a signature with many members get a ``salt``, as they may all share one partner.
    """
    pairs = project(entries, *_MEMBER_COLUMNS, "members", other=partner)
    candidates = pairs.filter(
        "label != other.label AND size <= other.reach AND other.size <= reach"
    )
    flattened = derive(candidates, other="other.node", other_label="other.label")
    return summarize(
        flattened, _PAIR_COLUMNS, salt=f"pmod(xxhash64(node), max({_SALT_COUNT_EXPR}))"
    )


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join staged pairs to the attributes of ``node`` and, as ``other_*``, those of ``other``."""
    other_attributes = attributes.toDF(
        "other", *(f"other_{name}" for name in attributes.columns[1:])
    )
    replicated = (
        pairs.select("other", "salt").distinct().join(other_attributes, "other")
    )
    return pairs.join(attributes, "node").join(replicated, ["other", "salt"])


def _passes_bitmap_filter(similarity: SimilaritySettings) -> str:
    """Return SQL testing that two bitmaps' Hamming distance is small enough to allow a match."""
    bit_counts = (
        f"bit_count(bitmap[{i}] ^ other_bitmap[{i}])" for i in range(BITMAP_WORDS)
    )
    percent = similarity.percent
    return f"{100 + percent} * ({' + '.join(bit_counts)}) <= {100 - percent} * (size + other_size)"


def _verify(
    pairs: DataFrame, index: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the labels of matching pairs. Tokens outside ``shared`` occur in no other text."""
    with_tokens = _join_pair_attributes(
        pairs, index.filter("size(shared) > 0").select("node", "size", "shared")
    )
    overlap_expr = "size(array_intersect(shared, other_shared))"
    percent = similarity.percent
    matches = with_tokens.filter(
        f"{100 + percent}L * {overlap_expr} >= {percent} * (size + other_size)"
    )
    return project(matches, node="label", other="other_label")
