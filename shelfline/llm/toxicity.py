"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

1. Spark computes each word's document frequency in the toxic and clean examples. Words associated
   with toxic examples become weighted *terms*; words found in clean examples are *benign* and are
   never treated as misspellings.
2. All other words are fuzzy-matched against the terms using ``LexiconTrie``.
3. Each hit is weighted by its context: lower inside quotation marks or near a reported-speech cue,
   and higher near a second-person cue.
4. Logistic regression maps the total weight and density of the hits to a score. It is fitted on
   out-of-fold features to avoid label leakage.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import total
from shelfline.llm.arrays import as_bytes, as_lists, hash_values, splitmix64, sigmoid
from shelfline.llm.batches import Columns, add_columns, flat_map, sanitize_text
from shelfline.llm.examples import sample_labelled_examples
from shelfline.llm.fuzzy import MAX_EDITS, MAX_TERM_LETTERS, LexiconTrie
from shelfline.llm.words import TokenizedTexts, split_words
from shelfline.operators.joins import join_lookups
from shelfline.sources.scratch import Scratch

# Second-person and reported-speech cues in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your you're yourself dich dir dein deine tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = (
    """said says called calling wrote quoted word term slur sagte nannte schrieb wort
    dit écrit traité mot dijo llamó escribió palabra""".split()
)

# Map leetspeak digits to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")
_SEPARATORS = r"[.,;:?/|()\[\]<>=_–—\x{A0}]+"
_EDGE_PUNCTUATION = r"^[^\pL\pM\pN]+|[^\pL\pM\pN]+$"
_OPENING_QUOTE = r"^[^\pL\pN]*([\"'“‘][^\pL\pN]*[\pL\pN]|[„«])"
_CLOSING_QUOTE = r"[\"'”“’»][^\pL\pN]*$"

_NUM_FOLDS = 5
# The prior odds against a word being a term are max(_MIN_ODDS, repeated words / _FEW_TERMS). This
# corrects for multiple comparisons: the more words are tested, the more look toxic by chance.
_MIN_ODDS, _FEW_TERMS = 1000, 10
_MIN_WEIGHT = 0.05
_MIN_BENIGN_EXAMPLES = 2
_WEIGHT_PER_EDIT = 0.8
# Logistic regression prior: the intercept, then the coefficients for total hit weight and density.
_PRIOR_COEFFICIENTS = np.array([-3.0, 1.5, 2.0])
_NEWTON_STEPS = 200


@dataclass(frozen=True)
class ContextSettings:
    """Context multipliers for a hit's weight.

    Cues are detected within ``window`` words on each side, quotation marks within ``quote_reach``.
    """

    window: int = 5
    quote_reach: int = 40
    quoted: float = 0.1
    reported: float = 0.4
    addressed: float = 1.5
    addressing: Sequence[str] = tuple(SECOND_PERSON_WORDS)
    reporting: Sequence[str] = tuple(REPORTED_SPEECH_WORDS)


def _read(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array]:
    """Return lowercase tokens with quotes intact, and their vocabulary without edge punctuation."""
    tokens = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _SEPARATORS, " ")
    )
    has_punctuation = pc.invert(pc.utf8_is_alnum(tokens.vocabulary))
    stripped = pc.replace_substring_regex(
        tokens.vocabulary.filter(has_punctuation), _EDGE_PUNCTUATION, ""
    )
    return tokens, pc.replace_with_mask(tokens.vocabulary, has_punctuation, stripped)


class Lexicon:
    """Lowercase terms with their ``weights``, and ``benign_words`` excluded from fuzzy matching.

    A fuzzy match is discounted by the number of benign words within the same edit distance of
    its term.
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        benign_words: Sequence[str] = (),
        context: ContextSettings = ContextSettings(),
    ):
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in weights):
            raise ValueError(f"a term has 1 to {MAX_TERM_LETTERS} letters")
        terms, benign_words = sorted(weights), [
            word for word in benign_words if word not in weights
        ]
        self.terms = pa.array(terms, pa.string())
        self._context = context
        self._innocent = pa.array(benign_words, pa.string())
        self._trie = LexiconTrie(terms)

        neighbours = np.zeros((len(terms), MAX_EDITS + 1))
        np.add.at(neighbours, tuple(self._trie.matches(benign_words)[1:]), 1)
        confidence = _WEIGHT_PER_EDIT ** np.arange(MAX_EDITS + 1) / (
            1 + neighbours.cumsum(axis=1)
        )
        self._weights = (
            np.array([weights[term] for term in terms])[:, None] * confidence
        )

    def hits(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's hits and features: ``[1, log1p(total weight), log1p(density)]``."""
        tokens, normalized_vocab = _read(texts)
        term_ids, edits = self._best_terms(normalized_vocab)
        positions = np.flatnonzero(term_ids[tokens.codes] >= 0)
        codes = tokens.codes[positions]
        rows = np.searchsorted(tokens.offsets, positions, "right") - 1
        factors = self._context_factors(tokens, normalized_vocab, positions, rows)
        weights = self._weights[term_ids[codes], edits[codes]] * factors

        fields = {
            "position": (positions - tokens.offsets[rows]).astype(np.int32),
            "word": normalized_vocab.take(codes),
            "term": self.terms.take(term_ids[codes]),
            "edits": edits[codes],
            "context": factors,
            "weight": weights,
        }
        hits = as_lists(pa.record_batch(fields).to_struct_array(), rows, len(texts))
        total_weight = np.bincount(rows, weights, len(texts))
        # Weight per 100 words, smoothed with 20 extra words so short texts don't get extreme values.
        density = 100 * total_weight / (tokens.counts + 20)
        return hits, np.column_stack(
            [np.ones(len(texts)), np.log1p(total_weight), np.log1p(density)]
        )

    def _best_terms(self, normalized_vocab: pa.Array) -> np.ndarray:
        """Return each word's highest-weighted term index and edit distance, or -1 if unmatched."""
        candidate_ids = np.flatnonzero(
            pc.invert(pc.is_in(normalized_vocab, self._innocent))
        )
        candidates = normalized_vocab.take(candidate_ids).to_numpy(zero_copy_only=False)
        leet_indices = np.flatnonzero(
            [not (word.isalpha() or word.isdigit()) for word in candidates]
        )
        variants = [
            *candidates,
            *(word.translate(_LEETSPEAK_TABLE) for word in candidates[leet_indices]),
        ]
        word_ids, term_ids, edits = self._trie.matches(variants)
        word_ids = np.append(candidate_ids, candidate_ids[leet_indices])[word_ids]

        order = np.lexsort([term_ids, -self._weights[term_ids, edits], word_ids])
        selected = order[np.unique(word_ids[order], return_index=True)[1]]
        best_matches = np.full((2, len(normalized_vocab)), -1, np.int32)
        best_matches[:, word_ids[selected]] = term_ids[selected], edits[selected]
        return best_matches

    def _context_factors(
        self,
        tokens: TokenizedTexts,
        normalized_vocab: pa.Array,
        positions: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        context = self._context
        first = tokens.offsets[rows]
        last = tokens.offsets[rows + 1] - 1

        def get_distances(
            mask: pa.Array, limit: int, min_before: int = 0, min_after: int = 0
        ) -> np.ndarray:
            """Return the distances to the nearest flagged tokens before and after each hit.

            A distance is infinite if the same text has no such token within ``limit``.
            """
            flagged = np.flatnonzero(mask.to_numpy(zero_copy_only=False)[tokens.codes])
            flagged = np.concatenate([[-np.inf], flagged, [np.inf]])
            before = flagged[
                np.searchsorted(flagged, positions - min_before, "right") - 1
            ]
            after = flagged[np.searchsorted(flagged, positions + min_after)]
            distances = np.array([positions - before, after - positions])
            return np.where(
                [before >= first, after <= last] & (distances <= limit),
                distances,
                np.inf,
            )

        def has_nearby_cue(cues: Sequence[str]) -> np.ndarray:
            is_cue = pc.is_in(normalized_vocab, pa.array(cues, pa.string()))
            return np.isfinite(get_distances(is_cue, context.window)).any(axis=0)

        opens_quote, closes_quote = (
            pc.match_substring_regex(tokens.vocabulary, pattern)
            for pattern in (_OPENING_QUOTE, _CLOSING_QUOTE)
        )
        prev_open_dist, next_open_dist = get_distances(
            opens_quote, context.quote_reach, min_after=1
        )
        prev_close_dist, next_close_dist = get_distances(
            closes_quote, context.quote_reach, min_before=1
        )
        is_quoted = (prev_open_dist < prev_close_dist) & (
            next_close_dist < next_open_dist
        )
        addressed_factor = np.where(
            has_nearby_cue(context.addressing), context.addressed, 1.0
        )
        reported_factor = np.where(
            has_nearby_cue(context.reporting), context.reported, 1.0
        )
        return np.where(is_quoted, context.quoted, addressed_factor) * reported_factor


@dataclass(frozen=True)
class ToxicityModel:
    """A learned or hand-written ``lexicon`` and its logistic regression coefficients, ``curve``."""

    lexicon: Lexicon
    curve: tuple[float, ...] = tuple(_PRIOR_COEFFICIENTS)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a document-level ``toxicity`` score from 0 to 1 and the ``hits`` that explain it.

    Each hit holds a ``position`` and ``word``, the matched ``term``, the edit distance (``edits``),
    the ``context`` multiplier and the final ``weight``. Null and empty texts score like any other
    text with no hits. Ties between equally weighted terms are broken alphabetically. Rows are
    scored independently, regardless of length or duplicates, and empty input gives empty output.
    Existing columns with the same names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        hits, features = broadcast_model.value.lexicon.hits(texts)
        return sigmoid((features * broadcast_model.value.curve).sum(axis=1)), hits

    hit_fields = "position:int, word:string, term:string, edits:int, context:double, weight:double"
    schema = f"toxicity double, hits array<struct<{hit_fields}>>"
    return add_columns(docs, schema, score_batch, sanitize_text(text_col))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    context: ContextSettings = ContextSettings(),
    max_examples: int = 50_000,
    max_terms: int = 5_000,
    max_benign_words: int = 100_000,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents labelled 0 or 1.

    Documents are drawn by ``sample_labelled_examples``. ``seed_terms`` get full weight regardless
    of the labels; without labels they make up the whole lexicon. The model is broadcast, so it is
    capped at ``max_terms`` terms and ``max_benign_words`` common words.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        sample = sample_labelled_examples(
            docs, labels, label_col, 2, max_examples, scratch, id_col, text_col
        )
        examples = _weight_by_duplicate_group(sample, scratch)
        schema = "word string, cell int, examples double"
        word_counts = flat_map(examples, schema, _count_words)
        words, counts, totals, num_tested = _select_candidate_words(
            word_counts, max_terms, max_benign_words, scratch
        )

        def build_lexicon(folds: np.ndarray) -> Lexicon:
            clean_counts, toxic_counts = counts[:, folds].sum(axis=1).T
            weights = _compute_term_weights(
                toxic_counts, clean_counts, *totals[folds].sum(axis=0), num_tested
            )
            term_weights = dict(zip(words[weights > 0], weights[weights > 0]))
            seed_weights = dict.fromkeys(map(str.lower, seed_terms), 1.0)
            return Lexicon(
                term_weights | seed_weights,
                words[clean_counts >= _MIN_BENIGN_EXAMPLES],
                context,
            )

        lexicons = spark.sparkContext.broadcast(
            list(map(build_lexicon, ~np.eye(_NUM_FOLDS, dtype=bool)))
        )
        schema = "label double, share double, amount double, density double"
        out_of_fold = flat_map(
            examples, schema, partial(_compute_out_of_fold_features, lexicons)
        ).toArrow()
        lexicons.destroy()
    return ToxicityModel(
        build_lexicon(np.ones(_NUM_FOLDS, bool)),
        _fit_logistic_regression(*map(np.array, out_of_fold.columns)),
    )


def _weight_by_duplicate_group(sample: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign duplicates, and most near-duplicates, to the same fold with a combined weight of 1.

    Otherwise every rare word in a heavily duplicated toxic text would look like a term.
    """
    examples = scratch.keep(
        add_columns(sample, "family bigint", _min_hashes, F.col("text"))
    )
    group_weights = scratch.keep(
        examples.groupBy("family").agg((1 / F.count("*")).alias("share"))
    )
    fold = F.pmod("family", F.lit(_NUM_FOLDS))
    return join_lookups(examples, group_weights).select("text", "label", fold, "share")


def _min_hashes(texts: pa.Array) -> Columns:
    tokens = split_words(texts)
    hashes = hash_values(as_bytes(tokens.vocabulary))[tokens.codes]
    rows = tokens.owners
    trigram_hashes = splitmix64(
        splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    )
    min_hashes = hash_values(as_bytes(texts))
    in_same_text = rows[:-2] == rows[2:]
    np.minimum.at(min_hashes, rows[2:][in_same_text], trigram_hashes[in_same_text])
    return [min_hashes.view(np.int64)]


def _count_words(
    texts: pa.Array, labels: pa.Array, folds: pa.Array, shares: pa.Array
) -> Iterator[Columns]:
    """Yield each word's weighted document frequency per ``cell`` (``2 * fold + label``)."""
    tokens, normalized_vocab = _read(texts)
    encoded_vocab = normalized_vocab.dictionary_encode()
    codes = encoded_vocab.indices.to_numpy().astype(np.int64)[tokens.codes]
    codes, rows = np.divmod(
        pc.unique(codes * len(texts) + tokens.owners).to_numpy(), len(texts)
    )
    cells = 2 * folds.to_numpy() + labels.to_numpy()
    counts = np.bincount(codes * 2 * _NUM_FOLDS + cells[rows], shares.to_numpy()[rows])
    codes, cells = np.divmod(np.flatnonzero(counts), 2 * _NUM_FOLDS)
    yield encoded_vocab.dictionary.take(codes), cells, counts[counts > 0]


def _select_candidate_words(
    word_counts: DataFrame, max_terms: int, max_benign_words: int, scratch: Scratch
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Select the most likely toxic terms and the most frequent benign words.

    Return the words, their counts by fold and label, the totals of those counts over all words, and
    the number of words that occur in more than one example.
    """
    cells = [f"cell_{i}" for i in range(2 * _NUM_FOLDS)]
    # Sum as decimals so the result does not depend on row order.
    frequency = F.col("examples").cast("decimal(18,6)")
    sums = (
        F.sum(F.when(F.col("cell") == i, frequency).otherwise(0))
        for i in range(len(cells))
    )
    valid_words = word_counts.filter(F.length("word").between(1, MAX_TERM_LETTERS))
    pivoted = scratch.keep(valid_words.groupBy("word").agg(*sums).toDF("word", *cells))
    clean_count, toxic_count = (
        F.expr(" + ".join(cells[label::2])).cast("double") for label in (0, 1)
    )
    *totals, num_tested = pivoted.agg(
        *map(total, cells), F.count_if(clean_count + toxic_count > 1)
    ).first()

    toxic_words = pivoted.filter(
        (toxic_count > 1) & (toxic_count > clean_count)
    ).orderBy(clean_count - toxic_count, "word")
    benign_words = pivoted.filter(clean_count >= _MIN_BENIGN_EXAMPLES).orderBy(
        -clean_count, "word"
    )
    candidates = (
        toxic_words.limit(max_terms)
        .union(benign_words.limit(max_benign_words))
        .distinct()
    )
    candidates = candidates.select(
        "word", *(F.col(cell).cast("double") for cell in cells)
    ).toArrow()
    counts = np.column_stack([candidates[cell] for cell in cells]).reshape(
        -1, _NUM_FOLDS, 2
    )
    return (
        candidates["word"].to_numpy(),
        counts,
        np.array(totals, float).reshape(_NUM_FOLDS, 2),
        num_tested,
    )


def _compute_term_weights(
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    total_clean: float,
    total_toxic: float,
    num_tested: int,
) -> np.ndarray:
    """Return each word's toxic rate times the confidence it is not due to chance, or 0 if low."""
    base_rate = (total_toxic + 1) / (total_toxic + total_clean + 2)
    toxic_rate = (toxic_counts + 0.01) / (toxic_counts + clean_counts + 0.02)
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_rate / base_rate
    ) + clean_counts * np.log((1 - toxic_rate) / (1 - base_rate))
    weights = toxic_rate * sigmoid(
        log_likelihood_ratio - np.log(max(_MIN_ODDS, num_tested / _FEW_TERMS))
    )
    return np.where(
        (toxic_rate > max(base_rate, 0.5)) & (weights >= _MIN_WEIGHT), weights, 0
    )


def _compute_out_of_fold_features(
    lexicons: Broadcast[list[Lexicon]],
    texts: pa.Array,
    labels: pa.Array,
    folds: pa.Array,
    shares: pa.Array,
) -> Iterator[Columns]:
    for fold in folds.unique():
        in_fold = pc.equal(folds, fold)
        _, features = lexicons.value[fold.as_py()].hits(texts.filter(in_fold))
        yield labels.filter(in_fold), shares.filter(in_fold), *features.T[1:]


def _fit_logistic_regression(
    labels: np.ndarray, shares: np.ndarray, *features: np.ndarray
) -> tuple[float, ...]:
    """Fit coefficients regularized toward the prior, using Newton steps with a Hessian upper bound."""
    inputs = np.column_stack([np.ones(len(labels)), *features])
    hessian_bound = inputs.T @ (inputs * shares[:, None]) / 4 + np.eye(
        len(_PRIOR_COEFFICIENTS)
    )
    coefs = _PRIOR_COEFFICIENTS.copy()
    for _ in range(_NEWTON_STEPS):
        gradient = (
            inputs.T @ (shares * (sigmoid(inputs @ coefs) - labels))
            + coefs
            - _PRIOR_COEFFICIENTS
        )
        coefs -= np.linalg.solve(hessian_bound, gradient)
    # Round off floating-point noise, which depends on the order of the examples.
    return tuple(coefs.round(6).tolist())
