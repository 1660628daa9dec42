import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.arrays import hash_values, splitmix64
from shelfline.llm.recompression import (
    NUM_CLASSES,
    compute_anchors,
    count_pairs,
    partition_classes,
    levels,
    recompress,
)
from shelfline.llm.repeats import fit_recompression_rounds, remove_repeated_passages
from shelfline.operators.sizing import SMALL_TABLE_BYTES_SETTING
from tests.llm.support import (
    assert_columns_unchanged,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_repeats(rows, window_size: int) -> list[tuple]:
    def get_windows(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_id_by_window = {}
    rows_with_ids = [row for row in rows if row[0] is not None]
    for doc_id, text in sorted(rows_with_ids, key=lambda row: -row[0]):
        min_id_by_window |= dict.fromkeys(get_windows(text), doc_id)
    expected = []
    for doc_id, text in rows:
        doc_windows = [] if doc_id is None else get_windows(text)
        starts = [
            start
            for start, window in enumerate(doc_windows)
            if min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        kept_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                len(kept_words) + len(removed_positions),
                len(removed_positions),
                kept_words,
            )
        )
    return expected


def assert_matches_brute_force(spark, rows, window_size: int) -> None:
    deduplicated = remove_repeated_passages(
        documents(spark, rows), window_size
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduplicated
    ]
    assert_same_rows(actual, brute_force_repeats(rows, window_size))


small_vocab_sequences = st.lists(st.integers(0, 3), max_size=30)
periodic_sequences = st.builds(
    list.__mul__, st.lists(st.integers(0, 3), max_size=5), st.integers(1, 20)
)
class_masks = st.integers(0, 999).map(
    lambda seed: np.random.default_rng(seed).random(NUM_CLASSES) < 0.5
)


def build_rounds(words: np.ndarray, count: int) -> list[np.ndarray]:
    rounds = []
    for _ in range(count):
        rounds.append(partition_classes(count_pairs(words, np.array([0]), rounds)))
    return rounds


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(small_vocab_sequences | periodic_sequences, min_size=5, max_size=5),
    st.lists(class_masks, max_size=8),
)
def test_identical_windows_share_an_anchor_regardless_of_context(parts, random_rounds):
    before, between, after, head, tail = parts
    window = head + tail or [0]
    words = splitmix64(np.array(before + window + between + window + after, np.uint64))
    starts = np.array([len(before), len(before) + len(window) + len(between)])
    for rounds in (build_rounds(words, levels(len(window))), random_rounds):
        isolated_anchor = compute_anchors(
            splitmix64(np.array(window, np.uint64)), np.array([0]), len(window), rounds
        )
        assert (
            compute_anchors(words, starts, len(window), rounds).tolist()
            == 2 * isolated_anchor.tolist()
        )


def test_anchors_are_sparse_and_disjoint_for_unrelated_texts():
    texts = [hash_values(generate_text(seed, 20_049).encode().split()) for seed in "ab"]
    rounds = build_rounds(np.concatenate(texts), levels(50))
    anchor_sets = [
        set(compute_anchors(words, np.arange(20_000), 50, rounds).tolist())
        for words in texts
    ]
    assert len(anchor_sets[0]) < 20_000 / 10
    assert not anchor_sets[0] & anchor_sets[1]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 40), max_size=200) | periodic_sequences)
def test_each_round_merges_at_least_a_quarter_of_adjacent_cross_class_pairs(sequence):
    words = splitmix64(np.array(sequence, np.uint64))
    rounds = build_rounds(words, 3)
    for round_index, step in enumerate(list(recompress(words, rounds))[1::2]):
        pair_counts = count_pairs(words, np.array([0]), rounds[:round_index])
        assert 4 * step.is_new.sum() >= pair_counts.sum() - pair_counts.trace()


def test_rounds_are_fitted_on_all_texts_regardless_of_partitioning(spark):
    texts = [
        "",
        "alone",
        "la la la",
        "a b " * 40,
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    hashed_texts = [hash_values(text.encode().split()) for text in texts]
    expected = []
    for _ in range(3):
        expected.append(
            partition_classes(
                sum(
                    count_pairs(words, np.array([0]), expected)
                    for words in hashed_texts
                )
            )
        )
    docs = documents(spark, enumerate(texts))
    for df in (docs, docs.coalesce(1)):
        assert np.array_equal(fit_recompression_rounds(df, 3), expected)


@pytest.mark.parametrize("size", [1, 7])
def test_dedup_matches_brute_force_on_small_vocabulary(spark, size):
    rng = random.Random(size)
    texts = (" ".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(40))
    assert_matches_brute_force(spark, list(enumerate(texts)), size)


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_dedup_matches_brute_force_on_passages_duplicates_runs_and_edge_cases(
    request, session
):
    passage = generate_text("passage", 130).split()
    long_text = generate_text("long", 70_000, "bb")
    rng = random.Random(2)
    rows = [
        (900, long_text),
        (901, " ".join(long_text.split()[65_400:65_700])),
        (902, None),
        (903, ""),
    ]
    for doc_id in range(300):
        start = rng.randrange(60)
        excerpt = " ".join(passage[start : start + rng.choice([49, 50, 51, 70])])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 20)}\n{excerpt}\t {generate_text(-doc_id, doc_id % 9)}",
            )
        )
    rows += [(400 + n, generate_text("copy", 90)) for n in range(150)]
    rows += [
        (600, "la " * 60),
        (601, "x " + "la " * 200),
        (602, "a b " * 30),
        (603, "b a " * 40),
    ]
    repeated = generate_text("twice", 60)
    unique = generate_text("inner", 60)
    rows += [
        (None, repeated),
        (700, repeated),
        (700, repeated),
        (701, repeated),
        (701, repeated),
        (701, unique),
    ]
    rows += [
        (None, " ".join(passage)),
        (-5, f"{generate_text('self', 55)} {generate_text('self', 55)}"),
    ]
    assert_matches_brute_force(request.getfixturevalue(session), rows, 50)


def test_dedup_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, "b c d x y z"),
        (2, " A\tb  c\nd é\n\nF x y z"),
        (3, None),
        (4, "b\xa0c d  "),
    ]
    conflicting_columns = ("_document", "_windows", "_kept", "start")
    deduplicated = collect_by_id(
        remove_repeated_passages(
            with_conflicting_columns(
                documents(spark, rows), "n_words", *conflicting_columns
            ),
            3,
        )
    )
    assert [deduplicated[n].text for n in (1, 2, 3, 4)] == [
        rows[0][1],
        " A\té\n\nF ",
        None,
        rows[3][1],
    ]
    assert (deduplicated[2].n_words, deduplicated[2].removed_spans) == (
        9,
        [(1, 4), (6, 9)],
    )
    assert_columns_unchanged(deduplicated.values(), *conflicting_columns)


def test_heavily_duplicated_document_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [(min(n, 1), "a b c d", n) for n in range(3000)]
    deduplicated_df = remove_repeated_passages(documents(session, rows, "fetch int"), 3)
    actual = deduplicated_df.selectExpr(
        "spark_partition_id() AS task", "n_removed"
    ).collect()
    assert Counter(row.n_removed for row in actual) == {0: 1, 4: 2999}
    assert max(Counter(row.task for row in actual).values()) < 1000
