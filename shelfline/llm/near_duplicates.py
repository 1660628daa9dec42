"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

1. Compute a 64-bit fingerprint per text and deduplicate the fingerprints before comparing them.
2. Split the bits into more blocks than the maximum Hamming distance, so matching fingerprints must
   agree on some blocks. Each combination of agreeing blocks partitions the fingerprints into
   *shards*, and only fingerprints in the same shard need to be compared.
3. Build and search each shard's BK-tree on an executor. Split oversized shards into several trees
   of bounded size, which are broadcast to the shard's other parts, or joined if there are too many.
4. Reduce the matches to spanning edges locally, then compute connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfline.functions.names import get_unique_column_name
from shelfline.llm.arrays import (
    HASH_BITS,
    as_bytes,
    pack_bits,
    iter_slices,
    unpack_bits,
)
from shelfline.llm.batches import (
    Columns,
    document_key,
    flat_map,
    join_by_document_key,
    sanitize_text,
)
from shelfline.llm.bk_tree import BkTree
from shelfline.llm.components import (
    EDGES_PER_BLOCK,
    connected_components,
    find_local_roots,
)
from shelfline.operators.joins import join_lookups, label_sums
from shelfline.sources.scratch import Scratch

_SEED = 42
_VOTES_PER_BATCH = 2**16
_MAX_AGREEMENT_MASKS = 64
_TREE_COLUMNS = ("members", "parents", "edges")


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for matching documents whose fingerprints differ in at most ``max_distance`` bits.

    ``shard_size`` (average fingerprints per shard), ``tree_size`` (fingerprints per tree) and
    ``block_links`` (edges merged per block) limit the work per task without affecting results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = 256
    tree_size: int = 2048
    block_links: int = EDGES_PER_BLOCK

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < HASH_BITS:
            raise ValueError(
                f"a shingle needs a word, and fewer than {HASH_BITS} bits may differ"
            )


def find_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, bigint ``fingerprint``, ``component_id`` and ``component_size`` of each row.

    ``component_id`` is the smallest id in the connected component, and is null only if all of its
    ids are null. Null texts and texts without words have fingerprint zero, so they form one group.
    Texts are never truncated, and a tied SimHash vote sets the bit to 0. Duplicate rows are
    preserved, empty input gives empty output, and other columns are ignored regardless of name.
    """
    result_store = Scratch(docs.sparkSession)
    fingerprints = result_store.keep(
        _compute_fingerprints(docs, settings, id_col, text_col)
    )
    with Scratch(docs.sparkSession) as scratch:
        groups = result_store.keep(
            _find_duplicate_groups(fingerprints, settings, scratch)
        )
    return join_lookups(fingerprints, groups, how="left").select(
        F.col("document.id").alias(id_col),
        "fingerprint",
        F.coalesce("first.id", "document.id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest id (nulls last).

    Ties are broken by text hash, then arbitrarily among rows with the same id and text. All
    columns pass through unchanged regardless of name, and empty input gives empty output.
    """
    key_col, keep_col = (
        get_unique_column_name(name, docs) for name in ("_document", "_stays")
    )
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.keep(
            _compute_fingerprints(docs, settings, id_col, text_col)
        )
        grouped = join_lookups(
            fingerprints,
            scratch.keep(_find_duplicate_groups(fingerprints, settings, scratch)),
        )
        is_first = F.col("document") == F.col("first")
        key_counts = grouped.groupBy(
            F.col("document").alias(key_col), is_first.alias(keep_col)
        ).count()
        duplicate_keys = key_counts.filter(
            ~F.col(keep_col) | (F.col("count") > 1)
        ).drop("count")
        duplicate_keys = Scratch(docs.sparkSession).keep(duplicate_keys)

    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    deduplicated = join_by_document_key(keyed_docs, duplicate_keys, how="anti")
    repeated_canonical_keys = duplicate_keys.filter(keep_col)
    if not repeated_canonical_keys.isEmpty():
        canonical_docs = join_by_document_key(
            keyed_docs, repeated_canonical_keys, how="semi"
        ).dropDuplicates([key_col])
        deduplicated = deduplicated.unionByName(canonical_docs)
    return deduplicated.drop(key_col)


def _compute_fingerprints(
    docs: DataFrame, settings: SimHashSettings, id_col: str, text_col: str
) -> DataFrame:
    def fingerprint_batch(
        document_keys: pa.Array, texts: pa.Array
    ) -> Iterator[Columns]:
        yield document_keys, [
            simhash(text, settings.shingle_words) for text in as_bytes(texts)
        ]

    texts = docs.select(
        document_key(id_col, text_col).alias("document"), sanitize_text(text_col)
    )
    return flat_map(
        texts, f"document {texts.dtypes[0][1]}, fingerprint bigint", fingerprint_batch
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the text's SimHash as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters
    are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    votes = np.zeros(HASH_BITS, np.int64)
    for batch in iter_slices(len(hashes), _VOTES_PER_BATCH):
        votes += unpack_bits(hashes[batch]).sum(axis=0, dtype=np.int32)
    return pack_bits(2 * votes > len(hashes)).view(np.int64).item()


def _find_duplicate_groups(
    fingerprints: DataFrame, settings: SimHashSettings, scratch: Scratch
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row component to its ``first`` document and ``size``."""
    sort_key = F.struct(F.isnull("document.id").alias("no_id"), "document")
    first_doc = F.min(sort_key).alias("first")
    row_count = F.count("*").alias("n")
    fingerprint_groups = scratch.keep(
        fingerprints.groupBy("fingerprint").agg(first_doc, row_count)
    )
    edges = build_fingerprint_edges(
        fingerprint_groups.select("fingerprint"), settings, scratch
    )
    roots = connected_components(edges, scratch, settings.block_links).toDF(
        "fingerprint", "root"
    )

    members = label_sums(fingerprint_groups, roots, how="left").filter(
        "root IS NOT NULL OR n > 1"
    )
    members = scratch.keep(
        members.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = members.groupBy("root").agg(
        F.min("first")["document"].alias("first"), F.sum("n").alias("size")
    )
    enriched = join_lookups(
        members.select("fingerprint", "root"), scratch.keep(components)
    )
    return enriched.drop("root")


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, settings: SimHashSettings, scratch: Scratch
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all matching pairs."""
    trees = scratch.keep(_build_shard_trees(distinct_fingerprints, settings, scratch))
    probes = F.col("members").alias("probes")
    split_trees = trees.filter("place.parts > 1")
    earlier_tree_keys = F.transform(
        F.sequence(F.lit(0), F.col("place.part") - 1),
        lambda part: F.col("place").withField("part", part),
    )
    cross_part_probes = split_trees.filter("place.part > 0").select(
        F.explode(earlier_tree_keys).alias("place"), probes
    )
    cross_part_searches = label_sums(
        cross_part_probes.repartition("place", F.col("probes")[0]), split_trees
    )
    searches = trees.select(probes, *_TREE_COLUMNS).union(
        cross_part_searches.select("probes", *_TREE_COLUMNS)
    )
    return flat_map(
        searches,
        "a bigint, b bigint",
        partial(_search_trees, radius=settings.max_distance),
    )


def build_agreement_masks(count: int, settings: SimHashSettings) -> list[int]:
    """Return bit masks such that any two matching fingerprints are equal under at least one mask.

    More blocks give more masks but also wider ones, so blocks are added until the masks are wide
    enough to partition ``count`` fingerprints into shards of the target size, or the mask limit
    would be exceeded.
    """
    radius = settings.max_distance
    for num_blocks in range(radius + 1, HASH_BITS + 1):
        block_masks = [
            sum(1 << bit for bit in range(block, HASH_BITS, num_blocks))
            for block in range(num_blocks)
        ]
        masks = [
            sum(subset) for subset in combinations(block_masks, num_blocks - radius)
        ]
        wide_enough = count <= settings.shard_size << min(
            mask.bit_count() for mask in masks
        )
        if wide_enough or math.comb(num_blocks + 1, radius) > _MAX_AGREEMENT_MASKS:
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(
    distinct_fingerprints: DataFrame, settings: SimHashSettings, scratch: Scratch
) -> DataFrame:
    """Build one BK-tree per shard part, keyed by the ``place`` struct (shard, part, parts)."""
    count = distinct_fingerprints.count()
    num_shards = max(1, math.ceil(count / settings.shard_size))
    shard_ids = (
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(num_shards))
        + mask_idx * num_shards
        for mask_idx, mask in enumerate(build_agreement_masks(count, settings))
    )
    sharded = distinct_fingerprints.withColumn("shard", F.explode(F.array(*shard_ids)))
    part_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / settings.tree_size).alias("parts")
    )
    sharded = join_lookups(
        sharded, scratch.keep(part_counts.filter("parts > 1")), how="left"
    )
    part = F.pmod(F.xxhash64("shard", "fingerprint"), "parts").alias("part")
    tree_members = (
        sharded.fillna({"parts": 1})
        .groupBy(F.struct("shard", part, "parts").alias("place"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    )
    tree_schema = "members array<bigint>, parents array<int>, edges array<tinyint>"
    return flat_map(
        tree_members, f"place {tree_members.dtypes[0][1]}, {tree_schema}", _build_trees
    )


def _build_trees(places: pa.Array, members: pa.ListArray) -> Iterator[Columns]:
    trees = [BkTree.build(row.values.to_numpy()) for row in members]
    yield places, members, [tree.parents for tree in trees], [
        tree.edges for tree in trees
    ]


def _search_trees(*columns: pa.ListArray, radius: int) -> Iterator[Columns]:
    edges = []
    for row in zip(*columns):
        probes, *tree_arrays = (cell.values.to_numpy() for cell in row)
        edge_batches = [
            _get_spanning_edges(*pairs)
            for pairs in BkTree(*tree_arrays).search(probes, radius)
        ]
        edges.append(_get_spanning_edges(*np.concatenate(edge_batches, axis=1)))
    yield _get_spanning_edges(*np.concatenate(edges, axis=1))


def _get_spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, roots = find_local_roots(a[a != b], b[a != b])
    return nodes[nodes != roots], roots[nodes != roots]
