"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts from length 0 up to the model order, with counts
aggregated by Spark over all training texts. A text is assigned to the language whose static model
encodes it in the fewest bits.

Each byte is predicted from its longest known context. If the byte is unseen in that context, an
*escape* is encoded and the model backs off to the next shorter context, excluding the bytes already
ruled out. The escape count is the number of distinct bytes seen in the context (method C).

An *n-gram* is a context followed by one byte, packed into an integer in big-endian order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.names import column, get_unique_column_name
from shelfline.llm.arrays import as_bytes, find_sorted, prefix_sums, iter_slices
from shelfline.llm.batches import Columns, add_columns, flat_map, sanitize_text
from shelfline.operators.joins import label_sums
from shelfline.operators.ranking import with_ranks
from shelfline.sources.scratch import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_ORDER = 6

# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_BYTE = 0xFF
_PADDING = bytes([_START_BYTE] * 7)
_BYTES_AT_ONCE = 2**21
_CODE_LENGTHS_PER_BATCH = 2**23


class _ContextLevel(NamedTuple):
    """Statistics for all contexts of one length.

    For each context, ``kinds`` is the number of distinct following bytes, ``totals`` is their total
    count, and ``excluded`` is the total count of the same bytes in the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM context tree for one language, with levels ordered by increasing context length."""

    levels: tuple[_ContextLevel, ...]

    @classmethod
    def build(cls, orders: np.ndarray, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Build a tree from counts sorted by order and n-gram. All n-gram suffixes must be present."""
        levels: list[_ContextLevel] = []
        for order in np.unique(orders).tolist():
            level_ngrams = ngrams[orders == order]
            level_counts = counts[orders == order]
            contexts, starts, distinct_counts = np.unique(
                level_ngrams >> 8, return_index=True, return_counts=True
            )
            suffix_counts = level_counts
            if levels:
                suffix_counts = levels[-1].counts[
                    np.searchsorted(levels[-1].grams, level_ngrams & _byte_mask(order))
                ]
            totals, excluded = np.add.reduceat(
                [level_counts, suffix_counts], starts, axis=1
            )
            levels.append(
                _ContextLevel(
                    level_ngrams,
                    level_counts,
                    contexts,
                    totals,
                    distinct_counts,
                    excluded,
                )
            )
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits, excluded_counts, num_excluded_bytes = np.zeros((3, len(ngrams)))
        is_pending = np.ones(len(ngrams), bool)
        for order, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(is_pending)
            context_found, nodes = find_sorted(
                level.contexts, (ngrams[rows] >> 8) & _byte_mask(order)
            )
            rows = rows[context_found]
            ngram_found, entries = find_sorted(
                level.grams, ngrams[rows] & _byte_mask(order + 1)
            )
            weights = level.kinds[nodes]
            total_weights = level.totals[nodes] - excluded_counts[rows] + weights
            weights[ngram_found] = level.counts[entries]
            bits[rows] += np.log2(total_weights / weights)
            excluded_counts[rows], num_excluded_bytes[rows] = (
                level.excluded[nodes],
                level.kinds[nodes],
            )
            is_pending[rows[ngram_found]] = False
        return bits + np.where(is_pending, np.log2(256 - num_excluded_bytes), 0)


def _byte_mask(num_bytes: int) -> int:
    return 2 ** (8 * num_bytes) - 1


@dataclass(frozen=True)
class LanguageModel:
    """PPM model with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each lowercased text (rows) per language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for rows, starts, ngrams in _iter_ngram_blocks(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy()
            for language_idx, tree in enumerate(self.trees.values()):
                ngram_bits = np.where(
                    distinct & 0xFF == _START_BYTE, 0, tree.code_lengths(distinct)
                )
                bits[rows, language_idx] += np.add.reduceat(ngram_bits[codes], starts)
        return bits

    def identify(self, texts: pa.Array) -> Columns:
        """Return the predicted language, its posterior and the bits per byte for each text."""
        texts = pc.utf8_lower(texts)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        scorable_rows = (
            np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
            if self.trees
            else []
        )
        for batch in iter_slices(
            len(scorable_rows), _CODE_LENGTHS_PER_BATCH // MAX_LANGUAGES
        ):
            rows = scorable_rows[batch]
            bits = self.code_lengths(texts.take(rows))
            min_bits = bits.min(axis=1)
            predictions[rows] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            scores[rows] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[rows] = min_bits / pc.binary_length(texts).to_numpy()[rows]
        return predictions, scores, pa.array(bits_per_byte, from_pandas=True)


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text indices, start offsets, n-grams) for each block, with one n-gram per byte."""
    contents = as_bytes(texts)
    joined = _PADDING.join([b"", *contents, b""])
    byte_windows = np.ndarray(len(joined) - len(_PADDING), ">i8", joined, strides=1)
    offsets = prefix_sums([len(text) + len(_PADDING) for text in contents])
    for block in iter_slices(len(byte_windows), _BYTES_AT_ONCE):
        rows = np.flatnonzero((offsets[1:] > block.start) & (offsets[:-1] < block.stop))
        yield rows, np.maximum(offsets[rows] - block.start, 0), byte_windows[
            block
        ] & _byte_mask(order + 1)


def fit_languages(
    docs: DataFrame,
    order: int = 3,
    max_grams: int = 4_000_000,
    *,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a PPM model on all labelled texts. Null and empty texts contribute no counts.

    The model keeps at most ``max_grams`` n-grams and backs off to shorter contexts for the rest.
    Only the excess is pruned: highest order first, then lowest relative frequency within the
    language. This ordering guarantees that the suffixes of a retained n-gram are also retained.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}, not {order}")
    label = column(label_col).cast("string")
    labelled = docs.where(label.isNotNull()).select(label, sanitize_text(text_col))
    partial_counts = flat_map(
        labelled, "lang string, gram bigint, n bigint", partial(_count, order=order)
    )
    total_count = F.sum("n").alias("n")
    suffixes = F.array(
        *(F.col("gram").bitwiseAND(_byte_mask(k + 1)) for k in range(order + 1))
    )

    with Scratch(docs.sparkSession) as scratch:
        max_order_counts = scratch.keep(
            partial_counts.groupBy("lang", "gram").agg(total_count)
        )
        language_sizes = scratch.keep(
            max_order_counts.groupBy("lang").agg(F.sum("n").alias("bytes"))
        )
        languages = sorted(row.lang for row in language_sizes.take(MAX_LANGUAGES + 1))
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"{label_col} has more than {MAX_LANGUAGES} different values"
            )
        ngrams = max_order_counts.select(
            "lang", F.posexplode(suffixes).alias("order", "gram"), "n"
        )
        ngrams = scratch.keep(ngrams.groupBy("lang", "order", "gram").agg(total_count))
        ngram_table = (
            _prune_ngrams(ngrams, language_sizes, max_grams)
            if ngrams.count() > max_grams
            else ngrams
        ).toArrow()

    def build_tree(language: str) -> ContextTree:
        language_ngrams = ngram_table.filter(pc.field("lang") == language).select(
            ["order", "gram", "n"]
        )
        language_ngrams = language_ngrams.sort_by(
            [("order", "ascending"), ("gram", "ascending")]
        )
        return ContextTree.build(
            *(values.to_numpy() for values in language_ngrams.columns)
        )

    return LanguageModel(
        order, {language: build_tree(language) for language in languages}
    )


def _prune_ngrams(
    ngrams: DataFrame, language_sizes: DataFrame, max_grams: int
) -> DataFrame:
    inverse_frequency = (F.col("bytes") / F.col("n")).alias("rarity")
    sort_key = F.struct("order", inverse_frequency, "gram", "lang")
    ranked = with_ranks(label_sums(ngrams, language_sizes), ngrams, place=sort_key)
    return ranked.where(F.col("place") <= max_grams).select(ngrams.columns)


def _count(labels: pa.Array, texts: pa.Array, order: int) -> Iterator[Columns]:
    for language in labels.unique():
        for _, _, ngrams in _iter_ngram_blocks(
            pc.utf8_lower(texts.filter(pc.equal(labels, language))), order
        ):
            distinct, counts = (
                field.to_numpy() for field in pc.value_counts(ngrams).flatten()
            )
            not_padding = distinct & 0xFF != _START_BYTE
            yield pa.repeat(language, not_padding.sum()), distinct[not_padding], counts[
                not_padding
            ]


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Predict each text's language, adding ``lang_pred``, ``lang_score`` and ``bits_per_byte``.

    The score is the language's posterior under a uniform prior; ties are broken by language name.
    Null texts and texts without letters get ``und``, score 0 and null ``bits_per_byte``, as do all
    texts if the model has no languages. Rows are scored independently, regardless of length or
    duplicates, and empty input gives empty output. Existing columns with these names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, lang_score double, bits_per_byte double"
    return add_columns(
        docs,
        schema,
        lambda texts: broadcast_model.value.identify(texts),
        sanitize_text(text_col),
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 7.0,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows confidently identified as one of the model's languages, unchanged.

    ``max_bits_per_byte`` rejects unknown scripts and noise, which even the best-matching language
    compresses by barely one bit per byte. Texts that ``identify_languages`` leaves undetermined
    are also dropped.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def is_known_language(texts: pa.Array) -> Columns:
        _, scores, bits_per_byte = broadcast_model.value.identify(texts)
        return [
            pc.and_(
                pa.array(scores >= min_score),
                pc.less_equal(bits_per_byte, max_bits_per_byte),
            )
        ]

    known_col = get_unique_column_name("_known", docs)
    return (
        add_columns(
            docs, f"{known_col} boolean", is_known_language, sanitize_text(text_col)
        )
        .where(known_col)
        .drop(known_col)
    )
