import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import language
from shelfline.llm.language import (
    fit_languages,
    identify_languages,
    filter_known_languages,
)
from tests.llm.support import (
    SYLLABLES,
    assert_columns_unchanged,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (n, generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, None, "aa"), (1, "", "dd"), (2, "qqq xxx", None)]
    return fit_languages(
        with_conflicting_columns(
            documents(spark, TRAINING_ROWS + edge_case_rows, "lang string"), "gram", "n"
        )
    )


def reference_code_length(text: str, lang: str, order: int = 3) -> float:
    def iter_contexts(content: str):
        padded = b"\xff" * order + content.encode()
        for pos in range(order, len(padded)):
            yield [padded[pos - size : pos] for size in range(order, -1, -1)], padded[
                pos
            ]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        step
        for _, t, label in TRAINING_ROWS
        if label == lang
        for step in iter_contexts(t)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("block", [5, 2**20])
def test_code_lengths_match_bytewise_reference(model, monkeypatch, block):
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", block)
    texts = [generate_text("new", 12, "bb"), "", "k", "kaki 漢 zzz réschto"]
    expected = [
        [reference_code_length(text, lang) for lang in SYLLABLES] for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("max_grams", [600, 10**6])
def test_next_byte_probabilities_sum_to_one_at_any_model_size(spark, max_grams):
    fitted = fit_languages(
        documents(spark, TRAINING_ROWS, "lang string"), max_grams=max_grams
    )
    assert (
        sum(len(level.grams) for t in fitted.trees.values() for level in t.levels)
        <= max_grams
    )
    for context in (b"sch", b"xxk", b"???", b"\xff\xff\xff"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert np.exp2(-fitted.trees["bb"].code_lengths(ngrams)).sum() == pytest.approx(
            1
        )


def reference_ngram_counts(rows, order: int = 3) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        padded = b"\xff" * order + text.encode()
        for end in range(order + 1, len(padded) + 1):
            for size in range(order + 1):
                counts[lang, size, int.from_bytes(padded[end - size - 1 : end])] += 1
    return counts


def get_ngram_counts(fitted) -> dict:
    return {
        (lang, order, ngram): n
        for lang, tree in fitted.trees.items()
        for order, level in enumerate(tree.levels)
        for ngram, n in zip(level.grams.tolist(), level.counts.tolist())
    }


def test_large_corpus_retains_rare_ngrams_and_their_documents(spark):
    # The reference numbers in the second document are synthetic test data.
    rows = [
        (1, generate_text(1, 200_000), "aa"),
        (2, "kaki 4711-0815 mimo 2093/66 #58 3790.12", "aa"),
    ]
    docs = documents(spark, rows, "lang string")
    fitted = fit_languages(docs)
    assert get_ngram_counts(fitted) == reference_ngram_counts(rows)
    assert collect_by_id(filter_known_languages(docs, fitted)).keys() == {1, 2}


def test_model_exactly_at_max_grams_is_not_pruned(spark):
    expected = reference_ngram_counts(TRAINING_ROWS)
    fitted = fit_languages(
        documents(spark, TRAINING_ROWS, "lang string"), max_grams=len(expected)
    )
    assert get_ngram_counts(fitted) == expected


@pytest.mark.parametrize(
    ("session", "surplus"), [("spark", 1), ("spark", 1500), ("at_scale", 300)]
)
def test_prunes_only_excess_ngrams_longest_and_rarest_first(request, session, surplus):
    rows = [*TRAINING_ROWS, (10, generate_text(10, 5000), "aa")]
    counts = reference_ngram_counts(rows)
    bytes_per_lang = Counter()
    for _, text, lang in rows:
        bytes_per_lang[lang] += len(text.encode())

    def sort_key(key: tuple) -> tuple:
        lang, order, ngram = key
        return order, bytes_per_lang[lang] / counts[key], ngram, lang

    docs = documents(request.getfixturevalue(session), rows, "lang string")
    retained = get_ngram_counts(fit_languages(docs, max_grams=len(counts) - surplus))
    assert retained == {
        key: counts[key] for key in sorted(counts, key=sort_key)[:-surplus]
    }
    assert all(
        (lang, order - 1, ngram % 256**order) in retained
        for lang, order, ngram in retained
        if order
    )


def test_identifies_unseen_texts_and_marks_letterless_texts_undetermined(spark, model):
    langs = list(SYLLABLES) * 10
    rows = [
        (n, generate_text(f"unseen {n}", 6, lang).upper())
        for n, lang in enumerate(langs)
    ]
    mostly_bb = f"{generate_text(0, 2000, 'aa')} {generate_text(0, 300_000, 'bb')}"
    rows += [(40, None), (41, ""), (None, "12 + 3 = 15!"), (43, mostly_bb), rows[0]]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows), "lang", "lang_pred"), model
    )
    assert predictions.count() == len(rows)
    predictions = collect_by_id(predictions)
    assert [predictions[n].lang_pred for n in (*range(30), 43)] == [*langs, "bb"]
    assert all(0.9 < predictions[n].lang_score <= 1 for n in range(30))
    undetermined = {
        (predictions[n].lang_pred, *predictions[n][-2:]) for n in (40, 41, None)
    }
    assert undetermined == {("und", 0.0, None)}
    assert_columns_unchanged(predictions.values(), "lang")


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], "lang string"
    )
    predictions = identify_languages(docs, fit_languages(docs)).collect()
    assert {(row.lang_pred, row.lang_score) for row in predictions} == {("yy", 0.5)}


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words", None)], "lang string")
    assert identify_languages(docs, fit_languages(docs)).first().lang_pred == "und"


def test_filter_drops_unknown_languages_and_letterless_texts(spark, model):
    rows = [
        (1, generate_text("clean", 40, "cc")),
        (2, "совсем другой язык " * 9),
        (3, None),
        (4, "4 5 6"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "_known", "lang_score")
    assert (
        filter_known_languages(docs, model).collect()
        == docs.filter("doc_id = 1").collect()
    )
