import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfline.llm.bk_tree import BkTree
from shelfline.llm.components import connected_components
from shelfline.llm.near_duplicates import (
    SimHashSettings,
    build_agreement_masks,
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
    simhash,
)
from shelfline.session import literal_frame
from shelfline.sources.scratch import Scratch
from tests.llm.support import (
    assert_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def make_clustered_fingerprints(count: int, num_clusters: int) -> list[int]:
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(num_clusters)]
    while len(fingerprints) < count:
        bit_flips = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bit_flips)
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


def make_near_duplicates() -> list[tuple[int, str]]:
    rng, texts = random.Random(1), []
    for cluster_id in range(12):
        words = generate_text(cluster_id, 300).split()
        for _ in range(8):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = generate_text(len(texts), 1, "bb")
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "text", ["", " \t", "One", "a B", "ÉA\x0bb\xa0c d d d d", generate_text(1, 500)]
)
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


def test_shingle_hash_matches_spark_xxhash64(spark):
    (spark_hash,) = spark.sql("SELECT xxhash64('É b c')").first()
    assert simhash("É b\nC".encode(), 3) == spark_hash


@pytest.mark.parametrize("radius", [0, 3, 9, 63])
def test_bk_tree_finds_exactly_the_members_within_radius(radius):
    fingerprints = make_clustered_fingerprints(900, 40)
    members = fingerprints[:800]
    probes = fingerprints[100:]
    batches = BkTree.build(np.array(members)).search(np.array(probes), radius)
    actual = [
        pair for batch in batches for pair in zip(*(side.tolist() for side in batch))
    ]
    expected = [
        (p, m) for p in probes for m in members if hamming_distance(p, m) <= radius
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(("count", "dealings"), [(10**5, 4), (10**9, 10), (10**11, 20)])
def test_any_three_bit_flips_leave_a_mask_unaffected_at_every_corpus_size(
    count, dealings
):
    masks = build_agreement_masks(count, SimHashSettings())
    assert len(masks) == dealings
    for bits in combinations(range(64), 3):
        flipped_bits = sum(1 << bit for bit in bits)
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_edges_from_oversized_shards_preserve_connected_components(request, session):
    spark = request.getfixturevalue(session)
    fingerprints = make_clustered_fingerprints(600, 3)
    fingerprints_df = literal_frame(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(
        fingerprints_df, SimHashSettings(shard_size=8, tree_size=16), Scratch(spark)
    )
    assert ("BroadcastHashJoin" in get_physical_plan(edges)) == (session == "spark")
    similar_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 3
    ]
    assert find_connected_components(edges.collect()) == find_connected_components(
        similar_pairs
    )


def test_connected_components_of_path_and_star_graphs_spanning_many_blocks(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(1, 200)]
        + [(999, 1000)] * 2
    )
    edges_df = literal_frame(spark, edges, "a bigint, b bigint")
    roots = connected_components(edges_df, Scratch(spark), block_links=40)
    members = roots.groupBy("root").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_near_duplicate_groups_match_brute_force_comparison(spark):
    rows = [
        *make_near_duplicates(),
        (200, None),
        (201, ""),
        (202, " \n"),
        (203, generate_text(0, 30_000, "cc")),
    ]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    similar_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    groups = find_connected_components(similar_pairs)
    assert any(len({fingerprints[doc_id] for doc_id in group}) > 2 for group in groups)

    result = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "fingerprint", "document")
    )
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id, size)
            for doc_id, fingerprint, group_id, size in result.collect()
        ],
        [
            (doc_id, fingerprints[doc_id], min(group), len(group))
            for group in groups
            for doc_id in group
        ],
    )


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_deduplicates_to_one_row_per_group_with_null_or_duplicate_ids(request, session):
    a, b, c, d, e = (generate_text(seed, 80) for seed in range(5))
    rows = [
        (None, a),
        (5, a),
        (7, a.upper()),
        (2, b),
        (2, b),
        (2, c),
        (None, d),
        (None, d),
    ]
    rows += [(9, None), (8, ""), *((doc_id, e) for doc_id in range(100, 500))]
    docs = with_conflicting_columns(
        documents(request.getfixturevalue(session), rows), "_document", "_stays"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.collect()
    expected = [(5, a), (2, b), (2, c), (None, d), (8, ""), (100, e)]
    assert_same_rows([row[:2] for row in deduplicated], expected)
    assert_columns_unchanged(deduplicated, "_document", "_stays")
