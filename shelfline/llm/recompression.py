"""Recompression: locally consistent parsing, so equal passages parse alike except at their edges.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the
symbols into left and right sets and replaces every left-right pair with a new symbol, one *level*
higher.

The left/right assignment is global to the corpus. Symbols are hashed into a few *classes*, Spark
counts the adjacent class pairs, and sides are assigned so that at least a quarter of the pairs
from different classes merge. A round is therefore stored as one bit per class. A new symbol's id is
a hash of its parts, so all tasks agree on ids without a dictionary, which would require shuffling
every symbol.

The *core* of a window is what remains after dropping, at each step, the edge symbols that could
merge with a symbol outside it. The core depends only on the words in the window.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from shelfline.llm.arrays import prefix_sums, splitmix64

NUM_CLASSES = 64

# About a quarter of all adjacent pairs are left-right pairs.
_GROWTH_PER_LEVEL = 4 / 3
# With fewer symbols than this, a window's core is so short that few windows share an anchor.
_SYMBOLS_PER_WINDOW = 16


class CompressionStep(NamedTuple):
    """The symbol sequence after one run or pair replacement step.

    Symbol ``i`` covers the words in ``[bounds[i], bounds[i + 1])``. A core spanning ``[i, j)``
    before the step spans ``[opening[i], closing[j])`` after it.
    """

    level: int
    symbols: np.ndarray
    bounds: np.ndarray
    is_new: np.ndarray
    opening: np.ndarray
    closing: np.ndarray


def levels(window_size: int) -> int:
    """Return the number of rounds to use for windows of ``window_size`` words."""
    return max(1, round(math.log(window_size / _SYMBOLS_PER_WINDOW, _GROWTH_PER_LEVEL)))


def count_pairs(
    symbols: np.ndarray, offsets: np.ndarray, rounds: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the adjacent class pairs in the round that follows ``rounds``.

    Entry ``[i, j]`` is how often class ``i`` precedes class ``j``. ``symbols`` holds the word
    hashes of texts that start at ``offsets``. Pairs are never merged or counted across texts, so
    the corpus totals do not depend on batching.
    """
    borders = np.zeros(len(symbols) + 1, bool)
    borders[offsets] = True
    for level, sides in enumerate([*rounds, None], 1):
        symbols, keep_mask, *_ = _replace_runs(symbols, level, borders)
        borders = borders[keep_mask]
        if sides is not None:
            symbols, keep_mask, *_ = _replace_pairs(symbols, level, borders, sides)
            borders = borders[keep_mask]
    classes = _get_symbol_classes(splitmix64(symbols, level))
    pair_ids = (classes[:-1] * NUM_CLASSES + classes[1:])[~borders[1:-1]]
    return np.bincount(pair_ids, minlength=NUM_CLASSES**2).reshape(
        NUM_CLASSES, NUM_CLASSES
    )


def partition_classes(pair_counts: np.ndarray) -> np.ndarray:
    """Return one round's mask of left classes, given the summed output of ``count_pairs``.

    A random assignment would merge a quarter of the pairs on average. Each class, most frequent
    first, is greedily assigned the side that maximises this expectation, so the result is at least
    as good.
    """
    pair_counts = pair_counts * ~np.eye(NUM_CLASSES, dtype=bool)
    left_prob = np.full(NUM_CLASSES, 0.5)
    for idx in np.argsort(-(pair_counts + pair_counts.T).sum(axis=0), kind="stable"):
        left_prob[idx] = (
            pair_counts[idx] @ (1 - left_prob) >= left_prob @ pair_counts[:, idx]
        )
    return left_prob == 1


def recompress(
    symbols: np.ndarray, rounds: Sequence[np.ndarray]
) -> Iterator[CompressionStep]:
    """Compress a sequence of word hashes, yielding two steps per round."""
    bounds = np.arange(len(symbols) + 1, dtype=np.int32)
    for level, sides in enumerate(rounds, 1):
        for replace_fn in (_replace_runs, partial(_replace_pairs, sides=sides)):
            symbols, keep_mask, can_open, can_close = replace_fn(
                symbols, level, borders=False
            )
            new_idx = np.cumsum(keep_mask, dtype=np.int32) - 1
            bounds = bounds[keep_mask]
            is_new = np.diff(np.flatnonzero(keep_mask)) > 1
            opening = new_idx + ~(keep_mask & can_open)
            closing = new_idx - (keep_mask & ~can_close)
            yield CompressionStep(level, symbols, bounds, is_new, opening, closing)


def _get_symbol_classes(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (NUM_CLASSES - 1)


def _replace_runs(
    symbols: np.ndarray, level: int, borders: np.ndarray | bool
) -> tuple[np.ndarray, ...]:
    """Replace each run of a repeated symbol with a new symbol.

    Returns the new sequence and three masks over the old boundaries: which are kept, which can
    open a core and which can close one.
    """
    keep_mask = np.ones(len(symbols) + 1, bool)
    keep_mask[1:-1] = symbols[1:] != symbols[:-1]
    keep_mask |= borders
    run_bounds = np.flatnonzero(keep_mask)
    new_symbols = symbols[run_bounds[:-1]]
    lengths = np.diff(run_bounds).astype(np.uint64)
    run_idx = np.flatnonzero(lengths > 1)
    new_symbols[run_idx] = splitmix64(
        new_symbols[run_idx] + splitmix64(lengths[run_idx]), level
    )
    # A run at the edge of a core may continue outside it.
    all_false = np.zeros_like(keep_mask)
    return new_symbols, keep_mask, all_false, all_false


def _replace_pairs(
    symbols: np.ndarray, level: int, borders: np.ndarray | bool, sides: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Replace each left-right pair with a new symbol, returning masks like ``_replace_runs``.

    A left symbol never merges with its predecessor, nor a right symbol with its successor.
    """
    hashes = splitmix64(symbols, level)
    is_left = sides[_get_symbol_classes(hashes)]
    can_open = np.append(is_left, True)
    can_close = np.append(True, ~is_left)
    keep_mask = can_open | can_close | borders
    pair_starts = np.flatnonzero(~keep_mask) - 1
    new_symbols = symbols.copy()
    new_symbols[pair_starts] = splitmix64(
        hashes[pair_starts] + symbols[pair_starts + 1]
    )
    return new_symbols[np.flatnonzero(keep_mask[:-1])], keep_mask, can_open, can_close


def compute_anchors(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    window_size: int,
    rounds: Sequence[np.ndarray],
) -> np.ndarray:
    """Return an anchor hash for each window of ``window_size`` words, equal for equal windows.

    The anchor is the minimum hash among the highest-level symbols created in the window's core, so
    adjacent windows usually share it. If no symbol is created, the first word's hash is used.

    A core shrinks by at least one word at each end per level, so ``level`` words on either side of
    a symbol are still inside the window. They are added to its hash as context, which prevents
    short common phrases from matching.
    """
    hash_sums = np.cumulative_sum(word_hashes, include_initial=True)
    # Each window tracks a range of ``candidates``; every step appends its new symbols' hashes.
    candidates = word_hashes
    best_ranges = np.array([starts, starts + 1])
    begin = starts
    end = starts + window_size
    has_core = np.ones(len(starts), bool)
    for step in recompress(word_hashes, rounds):
        begin = step.opening.take(begin, mode="clip")
        end = step.closing.take(end, mode="clip")
        has_core &= begin < end
        step_ranges = len(candidates) + prefix_sums(step.is_new).take(
            [begin, end], mode="clip"
        )
        np.copyto(
            best_ranges, step_ranges, where=has_core & (step_ranges[0] < step_ranges[1])
        )

        new_idx = np.flatnonzero(step.is_new)
        start_sums = hash_sums.take(step.bounds[new_idx] - step.level, mode="clip")
        end_sums = hash_sums.take(step.bounds[new_idx + 1] + step.level, mode="clip")
        candidates = np.append(
            candidates, step.symbols[new_idx] + end_sums - start_sums
        )
    return np.minimum.reduceat(
        np.append(candidates, candidates[:1]), best_ranges.T.ravel()
    )[::2]
