"""Detect benchmark items in documents using SimHash over item-sized sliding windows.

Texts are lower-cased, stripped of punctuation and split into overlapping *shingles* (word
n-grams). Each shingle is weighted by the byte length of its words, which downweights runs of
function words. In scripts written without spaces, each character counts as a word.

1. For each distinct item size, compute a weighted SimHash of every window of that size. Windows
   that share too little weight with the benchmark to pass step 3 are skipped. This prefilter
   eliminates nearly all of a corpus without affecting results.
2. Use a multi-index table to find all items of that size within a Hamming radius of the window.
3. Verify candidates using the exact weighted Jaccard similarity of the two shingle multisets.

Items shorter than a shingle are looked up by a hash of all their words, so they only match exactly.

The benchmark is broadcast in shards of bounded size; the documents are not shuffled.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.names import column, get_unique_column_name
from shelfline.llm import arrays
from shelfline.llm.arrays import HASH_BITS, expand_ranges, prefix_sums, iter_slices
from shelfline.llm.batches import Columns, add_columns, sanitize_text
from shelfline.llm.words import TokenizedTexts, split_words
from shelfline.sources.scratch import Scratch

_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_MAX_WORD_WEIGHT = 20
_WINDOWS_PER_BATCH = 2**16
_CANDIDATES_PER_BATCH = 2**21


@dataclass(frozen=True)
class OverlapSettings:
    """Match settings: a window must be within ``radius`` bits and reach ``min_similarity``.

    At a similarity of 0.8, fingerprints differ by about 10 bits, and by more than 15 in 3% of
    cases. The index's ``blocks`` and the benchmark's ``shard_bytes`` do not affect results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    blocks: int = 8
    shard_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and the similarity must be in (0, 1]"
            )
        if self.blocks not in (4, 8, 16, 32) or not 0 <= self.radius <= HASH_BITS:
            raise ValueError(
                f"use 4, 8, 16 or 32 blocks and a radius from 0 to {HASH_BITS}"
            )

    @property
    def flips(self) -> np.ndarray:
        """All possible XOR masks for the closest block of two fingerprints within the radius."""
        bits = [1 << bit for bit in range(HASH_BITS // self.blocks)]
        flip_counts = range(self.radius // self.blocks + 1)
        return np.array(
            [sum(flipped) for n in flip_counts for flipped in combinations(bits, n)]
        )


class Shingles(NamedTuple):
    """The ``hashes`` and ``weights`` of consecutive shingles."""

    hashes: np.ndarray
    weights: np.ndarray

    def between(self, start: int, end: int) -> "Shingles":
        return Shingles(self.hashes[start:end], self.weights[start:end])

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash, setting the bits that have a strict weighted majority."""
        offset = starts.min()
        hashes, weights = self.between(offset, ends.max())
        signs = 2 * arrays.unpack_bits(hashes).view(np.int8) - 1
        bit_sums = prefix_sums(signs * weights[:, None])
        return arrays.pack_bits(bit_sums[ends - offset] > bit_sums[starts - offset])

    def similarity(self, other: "Shingles") -> float:
        """Return the weighted Jaccard similarity of the two shingle multisets."""
        weight_by_hash = dict(zip(self.hashes.tolist(), self.weights.tolist()))
        intersection = Counter(self.hashes.tolist()) & Counter(other.hashes.tolist())
        shared_weight = sum(
            weight_by_hash[key] * count for key, count in intersection.items()
        )
        return shared_weight / int(
            self.weights.sum() + other.weights.sum() - shared_weight
        )


def extract_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case the texts, strip punctuation and split them into words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    return split_words(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def shingle(words: TokenizedTexts, size: int) -> tuple[Shingles, np.ndarray]:
    """Return the concatenated shingles of all texts and the per-text offsets into them."""
    word_hashes = arrays.hash_values(arrays.as_bytes(words.vocabulary))[words.codes]
    lengths = np.minimum(
        pc.binary_length(words.vocabulary).to_numpy(), _MAX_WORD_WEIGHT
    )
    weight_sums = prefix_sums(lengths[words.codes])
    counts = np.maximum(words.counts - size + 1, 0)
    _, starts = expand_ranges(words.offsets[:-1], words.offsets[:-1] + counts)
    factors = arrays.splitmix64(np.arange(size, dtype=np.uint64)) | 1
    hashes = arrays.splitmix64(
        sum(word_hashes[starts + n] * factors[n] for n in range(size))
    )
    return Shingles(
        hashes, weight_sums[starts + size] - weight_sums[starts]
    ), prefix_sums(counts)


class HammingIndex:
    """A multi-index hash table for Hamming radius search within a size class.

    If two fingerprints differ in at most ``radius`` bits, one of their ``blocks`` differs in at
    most ``radius // blocks``. Each entry is indexed by every such variant of each of its blocks.
    """

    def __init__(
        self, simhashes: np.ndarray, classes: np.ndarray, settings: OverlapSettings
    ):
        self._prints, self._settings = simhashes, settings
        keys = (self._keys(simhashes, classes)[:, :, None] ^ settings.flips).ravel()
        order = np.argsort(keys)
        self._filed = keys[order]
        self._entries = (order // (settings.blocks * len(settings.flips))).astype(
            np.int32
        )
        self._largest = np.unique_counts(self._filed).counts.max(initial=1)

    def _keys(self, simhashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        blocks = self._settings.blocks
        width = HASH_BITS // blocks
        block_idx = np.arange(blocks)
        values = (simhashes.view(np.int64)[:, None] >> (block_idx * width)) & (
            2**width - 1
        )
        return (classes[:, None] * blocks + block_idx) << width | values

    def near(
        self, simhashes: np.ndarray, classes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield distinct (probe index, entry index) pairs within the radius, in sorted order."""
        blocks = self._settings.blocks
        for batch in iter_slices(
            len(simhashes), _CANDIDATES_PER_BATCH // (blocks * self._largest)
        ):
            keys = self._keys(simhashes[batch], classes[batch]).ravel()
            key_idx, positions = expand_ranges(
                *np.searchsorted(self._filed, [keys, keys + 1])
            )
            probes = key_idx // blocks + batch.start
            entries = self._entries[positions]
            distances = arrays.hamming_distance(
                simhashes[probes], self._prints[entries]
            )
            is_match = distances <= self._settings.radius
            yield from sorted(
                set(zip(probes[is_match].tolist(), entries[is_match].tolist()))
            )


class ShortItemIndex:
    """An exact-match index for items of ``size`` words, which are shorter than a shingle."""

    def __init__(self, ids: pa.Array, words: TokenizedTexts, size: int):
        shingles, offsets = shingle(words, size)
        rows = np.flatnonzero(words.counts == size)
        rows = rows[np.argsort(shingles.hashes[offsets[rows]])]
        self._size = size
        self._ids = ids.take(rows)
        self._hashes = shingles.hashes[offsets[rows]]

    def matches(self, words: TokenizedTexts) -> Iterator[tuple[int, tuple]]:
        """Yield (text index, match) for the first occurrence of each item in each text."""
        shingles, offsets = shingle(words, self._size)
        is_item, entries = arrays.find_sorted(self._hashes, shingles.hashes)
        positions = np.flatnonzero(is_item)
        rows = np.searchsorted(offsets, positions, side="right") - 1
        _, first_idx = np.unique(rows * len(self._hashes) + entries, return_index=True)
        rows = rows[first_idx]
        positions = positions[first_idx]
        entries = entries[first_idx]
        ends = np.searchsorted(self._hashes, self._hashes[entries], side="right")
        for hit, item in zip(*expand_ranges(entries, ends)):
            start = positions[hit] - offsets[rows[hit]]
            yield rows[hit], (self._ids[item].as_py(), start, start + self._size, 1.0)


class BenchmarkShard:
    """A subset of benchmark items, indexed for matching against documents."""

    def __init__(self, ids: pa.Array, texts: pa.Array, settings: OverlapSettings):
        self._settings = settings
        words = extract_normalized_words(texts)
        short_sizes = (
            size for size in range(1, settings.shingle_words) if size in words.counts
        )
        self._short = [ShortItemIndex(ids, words, size) for size in short_sizes]
        self._shingles, offsets = shingle(words, settings.shingle_words)
        rows = np.flatnonzero(np.diff(offsets))
        self._ids = ids.take(rows)
        self._starts = offsets[rows]
        self._ends = offsets[rows + 1]
        sizes = self._ends - self._starts
        self._sizes = np.unique(sizes)
        spans = zip(self._starts[:, None], self._ends[:, None])
        simhashes = np.array(
            [self._shingles.fingerprints(*span)[0] for span in spans], np.uint64
        )
        self._index = HammingIndex(simhashes, sizes, settings)

        weight_sums = prefix_sums(self._shingles.weights)
        self._lightest = min(
            weight_sums[self._ends] - weight_sums[self._starts], default=math.inf
        )
        self._known = np.unique(self._shingles.hashes)
        self._maybe_known = np.zeros(
            2 ** max(20, (8 * len(self._known)).bit_length()), bool
        )
        self._maybe_known[self._slots(self._known)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._maybe_known) - 1)

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's best window per matching item as (id, start, end, similarity)."""
        words = extract_normalized_words(texts)
        shingles, offsets = shingle(words, self._settings.shingle_words)
        is_known = self._maybe_known[self._slots(shingles.hashes)]
        is_known[is_known], _ = arrays.find_sorted(
            self._known, shingles.hashes[is_known]
        )
        overlap = prefix_sums(shingles.weights * is_known)
        is_candidate = (
            np.diff(overlap[offsets]) / self._lightest >= self._settings.min_similarity
        )

        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(is_candidate):
            start, end = offsets[row : row + 2]
            results[row] = self._verify(
                shingles.between(start, end), overlap[start : end + 1]
            )
        for short_index in self._short:
            for row, match in short_index.matches(words):
                results[row].append(match)
        return results

    def _verify(self, doc_shingles: Shingles, overlap: np.ndarray) -> list[tuple]:
        best: dict[int, tuple[int, int, float]] = {}
        for starts, ends, sizes in self._windows(
            prefix_sums(doc_shingles.weights), overlap
        ):
            for window, item in self._index.near(
                doc_shingles.fingerprints(starts, ends), sizes
            ):
                start = starts[window]
                end = ends[window]
                best_similarity = best.get(item, (0,))[-1]
                if best_similarity == 1:
                    continue
                item_shingles = self._shingles.between(
                    self._starts[item], self._ends[item]
                )
                similarity = item_shingles.similarity(doc_shingles.between(start, end))
                if (
                    similarity >= self._settings.min_similarity
                    and similarity > best_similarity
                ):
                    best[item] = (
                        start,
                        end + self._settings.shingle_words - 1,
                        similarity,
                    )
        return [(self._ids[item].as_py(), *window) for item, window in best.items()]

    def _windows(
        self, weight_sums: np.ndarray, overlap: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate windows. A text shorter than an item is one window in that size class."""
        num_shingles = len(weight_sums) - 1
        for batch in iter_slices(num_shingles, _WINDOWS_PER_BATCH // len(self._sizes)):
            starts = np.arange(batch.start, batch.stop)[:, None]
            is_valid = (starts + self._sizes <= num_shingles) | (starts == 0)
            ends = np.minimum(starts + self._sizes, num_shingles)
            coverage = (overlap[ends] - overlap[starts]) / (
                weight_sums[ends] - weight_sums[starts]
            )
            start_idx, size_idx = np.nonzero(
                is_valid & (coverage >= self._settings.min_similarity)
            )
            if len(start_idx):
                yield start_idx + batch.start, ends[start_idx, size_idx], self._sizes[
                    size_idx
                ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    *,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    output_col: str = "matches",
) -> DataFrame:
    """Add ``matches``: the ``item_id``, ``start``, ``end`` and ``similarity`` of each item found.

    The range is the item's best window (the first on ties), as half-open word offsets excluding
    punctuation. Matches are sorted by item. An item shorter than a shingle matches with similarity
    1 when all its words appear consecutively. Texts and items that are null or contain no words
    never match, and items are deduplicated. Rows are searched independently, regardless of length
    or duplicates. Empty input returns no rows, and an empty benchmark produces no matches. An
    existing column with the same name is replaced.
    """
    spark = docs.sparkSession
    shard_matches_col = get_unique_column_name("_found", docs)
    items = (
        benchmark.select(column(item_col), sanitize_text(item_text_col))
        .toDF("id", "text")
        .distinct()
    )
    match_type = (
        f"struct<item_id:{items.dtypes[0][1]}, start:int, end:int, similarity:double>"
    )
    # An indexed item uses up to 20 times its text size, plus 12 bytes per block variant.
    num_variants = settings.blocks * len(settings.flips)
    item_bytes = 20 * F.octet_length("text").cast("bigint") + 12 * num_variants
    num_shards = math.ceil(
        (items.agg(F.sum(item_bytes)).first()[0] or 1) / settings.shard_bytes
    )

    def search_shard(df: DataFrame, shard: int) -> DataFrame:
        table = items.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(num_shards)) == shard
        ).toArrow()
        index = BenchmarkShard(
            *(values.combine_chunks() for values in table.columns), settings
        )
        batch_fn = partial(_matches, spark.sparkContext.broadcast(index))
        df = add_columns(
            df,
            f"{shard_matches_col} array<{match_type}>",
            batch_fn,
            sanitize_text(text_col),
        )
        combined = (
            F.concat(column(output_col), shard_matches_col)
            if shard
            else F.col(shard_matches_col)
        )
        return df.withColumn(output_col, F.sort_array(combined)).drop(shard_matches_col)

    # Materialize the result between shards so that a task holds only one shard in memory.
    result_df = search_shard(docs, 0)
    previous_scratch = Scratch(spark)
    for shard in range(1, num_shards):
        scratch = Scratch(spark)
        with previous_scratch:
            result_df = search_shard(scratch.keep(result_df), shard)
        previous_scratch = scratch
    return result_df


def _matches(shared: Broadcast[BenchmarkShard], texts: pa.Array) -> Columns:
    return [shared.value.matches(texts)]


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    **columns: str,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, leaving other rows unchanged."""
    matches_col = get_unique_column_name("_matches", docs)
    result_df = find_contamination(
        docs, benchmark, settings, output_col=matches_col, **columns
    )
    return result_df.filter(F.size(matches_col) == 0).drop(matches_col)
