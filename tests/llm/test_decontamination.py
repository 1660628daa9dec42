import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfline.llm.decontamination import (
    HammingIndex,
    OverlapSettings,
    drop_contaminated,
    find_contamination,
)
from shelfline.session import literal_frame
from tests.llm.support import (
    assert_columns_unchanged,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

ITEM_WORD_COUNTS = (5, 14, 30, 30, 60, 150, 200)
BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", size, "cc"))
    for n, size in enumerate(ITEM_WORD_COUNTS)
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return literal_frame(spark, rows, "item_id bigint, text string")


def make_contaminated_corpus() -> list[tuple[int, str]]:
    rng, rows = random.Random(7), []
    for doc_id in range(70):
        words = BENCHMARK_ITEMS[doc_id % 7][1].split()
        for _ in range(doc_id // 14):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
        padding = generate_text(doc_id, 25 * (doc_id % 2))
        rows.append((doc_id, f"{padding} {' '.join(words)} {padding}"))
    return rows


def find_best_windows(rows) -> list[tuple]:
    def get_shingle_weights(words: list[str]) -> Counter:
        weights = Counter()
        for shingle in zip(*(words[shift:] for shift in range(5))):
            weights[shingle] += sum(min(len(word.encode()), 20) for word in shingle)
        return weights

    expected = []
    for item_id, item in BENCHMARK_ITEMS:
        item_weights, size = get_shingle_weights(item.split()), len(item.split())
        for doc_id, text in rows:
            words = re.findall(r"\w+", text.lower())
            windows = (
                get_shingle_weights(words[n : n + size])
                for n in range(max(len(words) - size + 1, 1))
            )
            scores = [
                (window & item_weights).total() / (window | item_weights).total()
                for window in windows
            ]
            if max(scores) >= 0.8:
                start = scores.index(max(scores))
                end = min(start + size, len(words))
                expected.append((doc_id, item_id, start, end, max(scores)))
    return expected


def flat(df) -> list[tuple]:
    return [(row.doc_id, *match) for row in df.collect() for match in row.matches]


@pytest.mark.parametrize(
    ("radius", "blocks"), [(0, 4), (3, 4), (11, 4), (15, 8), (15, 16)]
)
def test_hamming_index_finds_all_same_class_fingerprints_within_radius(radius, blocks):
    rng = random.Random(radius)
    entries = [rng.getrandbits(64) for _ in range(60)] * 2
    bit_flips = (rng.sample(range(64), rng.randint(0, radius + 2)) for _ in range(600))
    probes = [rng.choice(entries) ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    settings = OverlapSettings(radius=radius, blocks=blocks)
    index = HammingIndex(np.array(entries, np.uint64), np.arange(120) // 70, settings)
    assert list(index.near(np.array(probes, np.uint64), np.arange(600) % 2)) == [
        (p, e)
        for p, probe in enumerate(probes)
        for e, entry in enumerate(entries)
        if p % 2 == e // 70 and (probe ^ entry).bit_count() <= radius
    ]


def test_contamination_matches_brute_force_window_comparison(spark):
    rows = make_contaminated_corpus()
    docs = documents(spark, rows)
    expected = find_best_windows(rows)
    assert 15 < sum(similarity < 1 for *_, similarity in expected)

    exhaustive_settings = OverlapSettings(radius=64, blocks=32, shard_bytes=40_000)
    assert_same_rows(
        flat(find_contamination(docs, benchmark(spark), exhaustive_settings)), expected
    )
    matched_pairs = {
        match[:2] for match in flat(find_contamination(docs, benchmark(spark)))
    }
    assert matched_pairs <= {match[:2] for match in expected}
    assert len(matched_pairs) >= 0.95 * len(expected)


def test_handles_casing_punctuation_and_edge_case_rows(spark):
    item = BENCHMARK_ITEMS[1][1]
    rows = [
        (1, "Intro:\n" + "!! ".join(item.upper().split()) + "…"),
        (2, f"{generate_text(2, 120_000)} {item} {item} {BENCHMARK_ITEMS[0][1]}"),
        (3, " ".join(item.split()[:9])),
        (4, "too short"),
        (5, None),
        *[(None, "")] * 2,
    ]
    edge_case_items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[1],
        (None, item),
        (20, None),
        (21, "too short"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "matches", "_found", "_matches"
    )
    result = collect_by_id(find_contamination(docs, benchmark(spark, edge_case_items)))
    assert result[1].matches == [(None, 1, 15, 1.0), (1, 1, 15, 1.0)]
    starts = [match[:2] for match in result[2].matches]
    assert starts == [(None, 120_000), (0, 120_028), (1, 120_000)]
    assert result[4].matches == [(21, 0, 2, 1.0)]
    assert [result[doc_id].matches for doc_id in (3, 5, None)] == [[]] * 3

    clean_docs = drop_contaminated(docs, benchmark(spark, edge_case_items))
    assert_same_rows([row[:2] for row in clean_docs.collect()], [rows[2], *rows[4:]])
    assert_columns_unchanged(clean_docs.collect(), "matches", "_found", "_matches")
    assert (
        get_physical_plan(clean_docs.select("*"), "simple").count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    "long_items", [[], BENCHMARK_ITEMS], ids=["alone", "beside_long_items"]
)
def test_short_items_match_exact_phrase_search(spark, long_items):
    rng = random.Random(3)
    vocabulary = ["ka", "kaki", "ki", "mo", "nori"]
    rows = [(n, " ".join(rng.choices(vocabulary, k=n % 12))) for n in range(60)]
    items = [(100 + n, rng.choices(vocabulary, k=1 + n % 4)) for n in range(40)]
    expected = []
    for doc_id, text in rows:
        words = text.split()
        for item_id, item in items:
            starts = [n for n in range(len(words)) if words[n : n + len(item)] == item]
            expected += [(doc_id, item_id, n, n + len(item), 1.0) for n in starts[:1]]
    assert {end - start for *_, start, end, _ in expected} == {1, 2, 3, 4}

    questions = [(item_id, ", ".join(item).upper() + "?") for item_id, item in items]
    benchmark_df = benchmark(
        spark, [*long_items, *questions, (200, "?!"), (201, ""), (202, None)]
    )
    assert_same_rows(
        flat(find_contamination(documents(spark, rows), benchmark_df)), expected
    )


def test_finds_items_within_sentences_in_unsegmented_scripts(spark):
    # The questions and sentences are synthetic test data.
    items = [(1, "蓝色的山在哪里？"), (2, "红河"), (3, "แมวอยู่ไหน")]
    rows = [
        (1, "他问蓝色的山在哪里和红河"),
        (2, "ถามว่าแมวอยู่ไหนนะ"),
        (3, "蓝色的河在这里"),
    ]
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(
        flat(result), [(1, 1, 2, 9, 1.0), (1, 2, 10, 12, 1.0), (2, 3, 6, 16, 1.0)]
    )


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
