"""The insults and the surrounding sentences are synthetic test data."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm.fuzzy import LexiconTrie, allowed_edits
from shelfline.llm.toxicity import Lexicon, fit_toxicity, score_toxicity
from shelfline.session import literal_frame
from tests.llm.support import (
    assert_columns_unchanged,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["blockhead", "nitwit", "dunce"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    options = [(a[1:], b, 1), (a, b[1:], 1), (a[1:], b[1:], a[0] != b[0])]
    options += [(a[2:], b[2:], 1)] * (len(a) > 1 and a[:2] == b[1::-1])
    return min(edit_distance(x, y) + cost for x, y, cost in options)


def make_toxic_text(seed: int, insults=INSULTS) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3):
        words.insert(rng.randrange(60), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 60) + " dance")
        for n in range(400)
    ]
    rows += [(n, make_toxic_text(0) + " bystander") for n in range(500, 800, 5)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    rows += [(401, None), (None, "nitwit"), rows[1]]
    labels += [(401, 0), (None, 1), (2, None), (3, 7), (9999, 1), labels[0]]
    docs = with_conflicting_columns(documents(spark, rows), "toxic", "label", "family")
    return fit_toxicity(docs, literal_frame(spark, labels, LABELS_SCHEMA))


def test_trie_matches_exactly_the_terms_within_allowed_edit_distance():
    rng = random.Random(9)

    def generate_words(count: int) -> list[str]:
        return ["".join(rng.choices("abç", k=rng.randint(1, 10))) for _ in range(count)]

    terms = sorted(set(generate_words(70)))
    words = [*generate_words(500), "", "a" * 500, "axbç", "🙂"]
    pairs = np.ndindex(len(words), len(terms))
    distances = ((w, t, edit_distance(words[w][:20], terms[t])) for w, t in pairs)
    expected = [
        [w, t, edits] for w, t, edits in distances if edits <= allowed_edits(terms[t])
    ]
    assert {edits for *_, edits in expected} == {0, 1, 2}
    assert sorted(LexiconTrie(terms).matches(words).T.tolist()) == expected


@pytest.mark.parametrize(
    ("text", "factor"),
    [
        ("what a nitwit", 1),
        ("You are such a NITWIT!", 1.5),
        ("you one two three four five nitwit", 1),
        ('the sign read "go home, you nitwit" in red', 0.1),
        ("on the wall: „nitwit“.", 0.1),
        ("sur le mur « nitwit » en rouge", 0.1),
        ('"hello" nitwit "goodbye"', 1),
        ('"hello", nitwit. "Goodbye."', 1),
        ('"hello." nitwit and the dogs\' bowls', 1),
        ('an open " quote nitwit', 1),
        ("the clerk was called a nitwit", 0.4),
        ("the word 'nitwit' is rude", 0.04),
    ],
)
def test_context_scales_hits_without_leaking_across_texts(text, factor):
    hits, _ = Lexicon({"nitwit": 1.0}).hits(
        pa.array(['you said "so', text, 'you" said'])
    )
    assert [hit["context"] for hit in hits.flatten().to_pylist()] == [
        pytest.approx(factor)
    ]


def test_lexicon_includes_insults_but_not_benign_words_from_duplicated_text(model):
    assert set(INSULTS) <= set(model.lexicon.terms.to_pylist())
    assert "bystander" not in model.lexicon.terms.to_pylist()


def test_flags_misspelled_insults_but_not_quotations_or_similar_benign_words(
    spark, model
):
    misspelled = ["blokhed", "n1tw1t", "nitiwt", "#itwit"]
    toxic = [make_toxic_text(1000 + n, [word]) for n, word in enumerate(misspelled)]
    toxic += [make_toxic_text(n) for n in range(2000, 2020)] + [
        "You dunce, you utter bl*ckhead!"
    ]
    clean = [generate_text(n, 60) for n in range(3000, 3040)] + [
        make_toxic_text(1, ["dance"])
    ]
    clean += ['The witness said "you dunce, you utter blockhead" was the term used.']
    scored = collect_by_id(
        score_toxicity(documents(spark, enumerate(toxic + clean)), model)
    )
    assert {row.text for row in scored.values() if row.toxicity >= 0.5} == set(toxic)
    assert {hit[1:4] for hit in scored[0].hits if hit.weight > 0.5} == {
        ("blokhed", "blockhead", 2)
    }


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        (4, "word " * 400_000 + "dunce"),
        *[(5, "same")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "hits", "_computed")
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(rows)
    assert [hit.position for row in scored for hit in row.hits] == [400_000]
    (baseline_score,) = {row.toxicity for row in scored if not row.hits}
    assert 0 < baseline_score < 0.1
    assert_columns_unchanged(scored, "_computed")


def test_seed_terms_work_without_labels(spark):
    docs = documents(spark, [(1, "you nitwitt"), (2, "good morning")])
    seeded_model = fit_toxicity(
        docs, literal_frame(spark, [], LABELS_SCHEMA), seed_terms=["Nitwit"]
    )
    scored = collect_by_id(score_toxicity(docs, seeded_model))
    assert scored[1].toxicity > 0.5 > scored[2].toxicity
