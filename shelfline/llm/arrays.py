"""Small NumPy helpers for ragged arrays and 64-bit hashes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

HASH_BITS = 64


def iter_slices(length: int, size: int) -> Iterator[slice]:
    """Split ``range(length)`` into consecutive slices of at most ``max(size, 1)`` elements."""
    size = max(size, 1)
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def prefix_sums(values: np.ndarray | list[int]) -> np.ndarray:
    """Return cumulative sums with a leading zero, e.g. to convert lengths to offsets."""
    return np.cumulative_sum(values, axis=0, dtype=np.int64, include_initial=True)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten half-open ranges, returning the range index and value of every element."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - prefix_sums(lengths)[:-1])[range_ids],
    )


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in the sorted ``keys``, and their indices in ``keys``."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert Arrow strings to an array of UTF-8 encoded Python ``bytes``."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and the string offsets into them."""
    strings = strings.cast(pa.string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_lists(values: pa.Array, owners: np.ndarray, count: int) -> pa.ListArray:
    """Group ``values`` into ``count`` lists by the ascending list indices in ``owners``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)), values
    )


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value that is stable across processes."""
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply SplitMix64, a bijective hash of 64-bit integers, using its published constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**HASH_BITS)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def unpack_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits."""
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, HASH_BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of 64 bits into hashes. This is the inverse of ``unpack_bits``."""
    return np.packbits(bits).view(np.uint64)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit values, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))
