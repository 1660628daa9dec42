"""Deduplicate long passages across documents using recompression, keeping the earliest copy.

Each round of ``recompression`` is a Spark job over all texts. After the last round, equal word
windows have the same *anchor*, a high-level symbol. An *anchor span* is a run of adjacent windows
with the same anchor, so the corpus is shuffled as one small row per span rather than one per word.

1. Only anchors shared by multiple documents are duplicate candidates.
2. A span is a full duplicate if an earlier document has the same words under the same anchor. This
   resolves exact copies and the interiors of passages, however many documents share them.
3. If an anchor has spans with different content, as at the edge of a passage, the first document
   with each variant is compared window by window.

Spans are compared by a 128-bit digest of their words, stored in the ``wording`` column.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfline.functions.names import column, get_unique_column_name
from shelfline.llm.arrays import as_bytes, byte_view, expand_ranges, iter_slices
from shelfline.llm.batches import (
    Columns,
    add_columns,
    document_key,
    flat_map,
    join_by_document_key,
    sanitize_text,
)
from shelfline.llm.recompression import (
    NUM_CLASSES,
    compute_anchors,
    count_pairs,
    partition_classes,
    levels,
)
from shelfline.llm.words import TokenizedTexts, split_words
from shelfline.operators.joins import join_lookups
from shelfline.sources.scratch import Scratch

WINDOW_WORDS = 50

_WINDOWS_AT_ONCE = 2**16
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_TRIM_STATS_SCHEMA = (
    "n_words bigint, n_removed bigint, removed_spans array<struct<start:int, end:int>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim on the original input. Formatting
    outside the removed spans is preserved. Adds ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (half-open ranges of word indices).

    All rows are preserved, and empty input gives empty output. Null texts stay null and, like empty
    texts, have no words; long texts are not truncated. Duplicates within a document or between rows
    with the same id are kept, and rows with a null id are excluded from matching. The three new
    columns overwrite existing columns of the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    key_col, windows_col, trimmed_col = (
        get_unique_column_name(name, docs)
        for name in ("_document", "_windows", "_kept")
    )
    with Scratch(docs.sparkSession) as scratch:
        texts = docs.filter(column(id_col).isNotNull()).select(
            document_key(id_col, text_col).alias("document"),
            sanitize_text(text_col).alias("text"),
        )
        duplicates_df = _group_ranges_by_document(
            _find_repeated_windows(texts, window, scratch)
        )
        duplicates_df = Scratch(docs.sparkSession).keep(
            duplicates_df.toDF(key_col, windows_col)
        )

    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    joined_df = join_by_document_key(keyed_df, duplicates_df, how="left")
    trim_fn = partial(_trim_texts, window=window)
    schema = f"{trimmed_col} string, {_TRIM_STATS_SCHEMA}"
    trimmed_df = add_columns(
        joined_df, schema, trim_fn, sanitize_text(text_col), F.col(windows_col)
    )
    return trimmed_df.withColumn(
        text_col, F.coalesce(trimmed_col, column(text_col))
    ).drop(key_col, windows_col, trimmed_col)


def fit_recompression_rounds(texts: DataFrame, count: int) -> list[np.ndarray]:
    """Fit ``count`` rounds on the ``text`` column and return each round's left/right assignment.

    Tasks recompute the earlier rounds, because materialised symbols would be larger than the texts.
    Each batch emits at most ``NUM_CLASSES`` squared counts, regardless of the corpus.
    """
    rounds: list[np.ndarray] = []
    for _ in range(count):
        count_fn = partial(_count_adjacent_pairs, rounds=tuple(rounds))
        counts_df = flat_map(
            texts.select("text"), "before int, after int, n bigint", count_fn
        )
        totals = (
            counts_df.groupBy("before", "after").agg(F.sum("n").alias("n")).toArrow()
        )
        pair_counts = np.zeros((NUM_CLASSES, NUM_CLASSES), np.int64)
        pair_counts[totals["before"].to_numpy(), totals["after"].to_numpy()] = totals[
            "n"
        ].to_numpy()
        rounds.append(partition_classes(pair_counts))
    return rounds


def _count_adjacent_pairs(
    texts: pa.Array, rounds: Sequence[np.ndarray]
) -> Iterator[Columns]:
    words = split_words(texts)
    pair_counts = count_pairs(words.hashes, words.offsets, rounds)
    yield *map(np.ascontiguousarray, np.nonzero(pair_counts)), pair_counts[
        pair_counts > 0
    ]


def _find_repeated_windows(
    texts: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return the ``[start, end)`` window ranges of each document that occur in an earlier one."""
    schema = f"document {texts.dtypes[0][1]}, start int, end int, wording binary"
    extract_fn = partial(
        _extract_anchor_spans,
        window=window,
        rounds=fit_recompression_rounds(texts, levels(window)),
    )
    with Scratch(texts.sparkSession) as temp_store:
        spans_df = temp_store.keep(
            flat_map(texts, f"{schema}, anchor bigint", extract_fn)
        )
        shared_anchors_df = temp_store.keep(
            _find_shared_keys(spans_df, "anchor").select("anchor")
        )
        spans_df = scratch.keep(join_lookups(spans_df, shared_anchors_df, how="semi"))
    spans_df = scratch.keep(_mark_repeated(spans_df, scratch).drop("wording"))

    first_seen_df = spans_df.filter("NOT repeated")
    ambiguous_anchors_df = scratch.keep(
        _find_shared_keys(first_seen_df, "anchor").select("anchor")
    )
    unresolved_df = scratch.keep(
        _group_ranges_by_document(
            join_lookups(first_seen_df, ambiguous_anchors_df, how="semi")
        )
    )
    candidates_df = join_by_document_key(texts, unresolved_df).select(
        "document", "text", "windows"
    )
    windows_df = scratch.keep(
        flat_map(candidates_df, schema, partial(_hash_windows, window=window))
    )
    flagged_df = spans_df.unionByName(
        _mark_repeated(windows_df, scratch), allowMissingColumns=True
    )
    return flagged_df.filter("repeated")


def _find_shared_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return the keys that occur under multiple document ids, with the smallest as ``first_id``."""
    id_bounds_df = df.groupBy(key_col).agg(
        F.min("document.id").alias("first_id"), F.max("document.id").alias("last_id")
    )
    return id_bounds_df.filter("first_id < last_id").drop("last_id")


def _mark_repeated(df: DataFrame, scratch: Scratch) -> DataFrame:
    joined_df = join_lookups(
        df, scratch.keep(_find_shared_keys(df, "wording")), how="left"
    )
    return joined_df.withColumn(
        "repeated", F.expr("(first_id < document.id) IS TRUE")
    ).drop("first_id")


def _group_ranges_by_document(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's adjacent ranges into a ``windows`` struct of starts and ends."""
    starts = F.collect_set("start")
    ends = F.collect_set("end")
    windows = F.struct(
        F.sort_array(F.array_except(starts, ends)).alias("starts"),
        F.sort_array(F.array_except(ends, starts)).alias("ends"),
    )
    return ranges_df.groupBy("document").agg(windows.alias("windows"))


def _extract_anchor_spans(
    documents: pa.Array, texts: pa.Array, window: int, rounds: Sequence[np.ndarray]
) -> Iterator[Columns]:
    words = split_words(texts)
    hashes, offsets = words.hashes, words.offsets
    row_idx, starts = expand_ranges(
        offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - window + 1)
    )

    anchors = np.empty(len(starts), np.uint64)
    for batch in iter_slices(len(starts), _WINDOWS_AT_ONCE):
        first, last = starts[batch][[0, -1]]
        anchors[batch] = compute_anchors(
            hashes[first : last + window], starts[batch] - first, window, rounds
        )

    span_starts = np.ones(len(starts), bool)
    span_starts[1:] = (anchors[1:] != anchors[:-1]) | (row_idx[1:] != row_idx[:-1])
    span_starts = np.flatnonzero(span_starts)
    row_idx = row_idx[span_starts]
    begin = starts[span_starts]
    end = begin + np.diff(span_starts, append=len(starts))
    digests = _hash_spans(words, begin, end + window - 1)
    begin = begin - offsets[row_idx]
    end = end - offsets[row_idx]
    yield documents.take(row_idx), begin, end, digests, anchors[span_starts].view(
        np.int64
    )


def _hash_windows(
    documents: pa.Array, texts: pa.Array, windows: pa.StructArray, window: int
) -> Iterator[Columns]:
    words, (starts, ends) = split_words(texts), windows.flatten()
    range_idx, window_idx = expand_ranges(
        starts.flatten().to_numpy(), ends.flatten().to_numpy()
    )
    row_idx = pc.list_parent_indices(starts).to_numpy()[range_idx]
    offsets = words.offsets[row_idx] + window_idx
    yield documents.take(row_idx), window_idx, window_idx + 1, _hash_spans(
        words, offsets, offsets + window
    )


def _hash_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    delimited_vocab = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "", " "
    )
    data, offsets = byte_view(delimited_vocab.take(words.codes))
    content = memoryview(data)
    spans = zip(offsets[starts].tolist(), offsets[ends].tolist())
    return [xxh3_128_digest(content[start:end]) for start, end in spans]


def _trim_texts(texts: pa.Array, windows: pa.StructArray, window: int) -> Columns:
    rows = zip(as_bytes(texts), windows.to_pylist())
    trimmed = (
        (
            _remove_spans(text, **ranges, window=window)
            if ranges
            else (None, len(text.split()), 0, [])
        )
        for text, ranges in rows
    )
    return list(map(list, zip(*trimmed)))


def _remove_spans(
    text: bytes, starts: list[int], ends: list[int], window: int
) -> tuple:
    """Remove the words in the given window ranges, along with their trailing whitespace.

    Returns the trimmed text, the original word count, the removed word count and the removed spans.
    """
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    spans: list[tuple[int, int]] = []
    for start, end in zip(starts, ends):
        if spans and start <= spans[-1][1]:
            start, _ = spans.pop()
        spans.append((start, end + window - 1))
    bounds = [0, *word_offsets[np.ravel(spans)], len(text)]
    trimmed_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        trimmed_text,
        len(word_offsets) - 1,
        sum(end - start for start, end in spans),
        spans,
    )
