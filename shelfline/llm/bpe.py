"""Encode and decode text using a byte-level BPE file in the ``tokenizers`` format.

Each task splits its texts on whitespace into *chunks* and caches their token ids. Uncached chunks
in each batch are normalised and pre-tokenized as configured in the file, and the distinct words
are encoded together by ``PrefixEncoder``. No shuffle is needed. The ``tokenizers`` library is used
only for that preprocessing, which depends on its own Unicode tables.
"""

import json
import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfline.functions.names import column
from shelfline.llm.arrays import as_bytes, byte_view
from shelfline.llm.batches import Columns, add_columns, sanitize_text
from shelfline.llm.prefix_bpe import PrefixEncoder

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_REMEMBERED_BYTES = 32 * 2**20
_CHUNKS_PER_BATCH = 2**12

# Byte-level BPE maps these bytes to the same code point, and the rest to code points from U+0100.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_PROBE_TEXT = " It's 12  words,\n\nor\tso.\nÉt é \n ?"


def encode_texts(
    docs: DataFrame, tokenizer_file: str, *, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` by encoding the full text without extra tokens, truncation or padding.

    Special tokens in the text map to their ids. Null and empty texts produce an empty list. Rows
    are encoded independently, regardless of length or duplicates, and empty input returns no rows.
    An existing column with the same name is replaced.
    """
    get_codec = _broadcast_tokenizer(docs, tokenizer_file)
    schema = "token_ids array<int>"
    return add_columns(
        docs, schema, lambda texts: [get_codec().encode(texts)], sanitize_text(text_col)
    )


def decode_ids(
    docs: DataFrame, tokenizer_file: str, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column, including special tokens.

    Null and unknown ids are skipped, and a null list is treated as empty. If the file has no
    decoder, the raw vocabulary tokens are joined with spaces.
    """
    get_codec = _broadcast_tokenizer(docs, tokenizer_file)
    return add_columns(
        docs, "decoded string", lambda ids: [get_codec().decode(ids)], column(ids_col)
    )


def round_trip(
    docs: DataFrame, tokenizer_file: str, *, text_col: str = "text"
) -> DataFrame:
    """Run the equivalent of ``encode_texts`` followed by ``decode_ids`` in a single Python UDF."""
    get_codec = _broadcast_tokenizer(docs, tokenizer_file)

    def encode_decode(texts: pa.Array) -> Columns:
        ids = get_codec().encode(texts)
        return ids, get_codec().decode(ids)

    return add_columns(
        docs,
        "token_ids array<int>, decoded string",
        encode_decode,
        sanitize_text(text_col),
    )


class Codec:
    """Batch encoder and decoder built from a tokenizer's JSON ``definition``."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _validate_tokenizer(config)
        model = config["model"]
        tokenizer = _build_empty_tokenizer(config)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._encoder = PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._spellings = {
            idx: token for token, idx in (model["vocab"] | self._special).items()
        }
        self._has_decoder = config["decoder"] is not None
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

        chunks, _ = _split_into_chunks(pa.array([_PROBE_TEXT]))
        if list(chain(*map(self._words, chunks.to_pylist()))) != self._words(
            _PROBE_TEXT
        ):
            raise ValueError("this tokenizer's words reach across white space")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to ids. Cache eviction keeps the oldest chunks, usually the most common."""
        if self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        chunks, offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        cache_idx = self._remember(dict_encoded.dictionary)
        ids = self._known_ids.take(cache_idx[dict_encoded.indices.to_numpy()])
        # Release explicitly: Arrow's pool retains freed pages, and the worker outlives the task.
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        matches = pc.index_in(self._known, chunks)
        cache_idx = np.full(len(chunks), -1)
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        misses = np.flatnonzero(cache_idx < 0)
        # Sort so that chunks batched into the same trie share the longest prefixes.
        misses = misses[pc.sort_indices(pc.ascii_lower(chunks.take(misses))).to_numpy()]
        cache_idx[misses] = len(self._known) + np.arange(len(misses))
        batches = np.array_split(misses, len(misses) // _CHUNKS_PER_BATCH + 1)
        encoded = [self._encode_chunks(chunks.take(batch)) for batch in batches]
        self._known = pa.concat_arrays([self._known, chunks.take(misses)])
        self._known_ids = pa.concat_arrays([self._known_ids, *encoded])
        return cache_idx

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        # The split puts special tokens at odd indices and plain text at even indices.
        splits = [
            self._around_special(chunk)
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        words = {text: self._words(text) for parts in splits for text in parts[::2]}
        ids = self._encoder.encode(set(chain.from_iterable(words.values())))

        def get_ids(part: str) -> list[int]:
            if part in self._special:
                return [self._special[part]]
            return [token_id for word in words[part] for token_id in ids[word]]

        return pa.array(
            [list(chain(*map(get_ids, parts))) for parts in splits], _TOKEN_IDS_TYPE
        )

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.values.fill_null(-1).to_numpy()
        token_bytes = self._token_bytes
        in_range = (flat_ids >= 0) & (flat_ids < len(token_bytes))
        tokens = token_bytes.take(pa.array(flat_ids, mask=~in_range))
        valid = np.flatnonzero(tokens.is_valid())
        lists = pa.ListArray.from_arrays(
            np.searchsorted(valid, ids.offsets), tokens.drop_null()
        )
        if not self._has_decoder:
            return pc.binary_join(lists, b" ").cast(pa.string())
        joined = as_bytes(pc.binary_join(lists, b""))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    @cached_property
    def _token_bytes(self) -> pa.Array:
        code_points = count(0x100)
        char_to_byte = {
            chr(b if b in _PRINTABLE else next(code_points)): b for b in range(256)
        }

        def token_to_bytes(token: str) -> bytes:
            is_decodable = self._has_decoder and char_to_byte.keys() >= set(token)
            return (
                bytes(map(char_to_byte.get, token)) if is_decodable else token.encode()
            )

        tokens = map(self._spellings.get, range(max(self._spellings) + 1))
        return pa.array(
            [token and token_to_bytes(token) for token in tokens], pa.binary()
        )


def _build_empty_tokenizer(config: dict) -> Tokenizer:
    """Build a tokenizer with the configured normalizer and pre-tokenizer but no vocabulary."""
    steps = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    return Tokenizer.from_str(json.dumps(steps | {"model": empty_model}))


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *_, last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    requirements = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, model_options)),
        "byte-level symbols": last_pre_tokenizer.get("type") == "ByteLevel",
        "a byte-level decoder or none": not decoder or decoder["type"] == "ByteLevel",
        "special tokens that match literally and hold no white space": not any(
            any(map(token.get, token_options)) or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {' and '.join(unmet)}")


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space or LF ending a whitespace run; return chunks and per-text offsets."""
    data, offsets = byte_view(texts)
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators[~_MAY_START_SPACE[data[separators + 1]]]] = is_boundary[
        offsets
    ] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(bounds, offsets)


@lru_cache(maxsize=1)
def _get_cached_codec(definition: str) -> Codec:
    """Return the worker's cached codec, so that its chunk cache is reused across tasks."""
    return Codec(definition)


def _broadcast_tokenizer(docs: DataFrame, tokenizer_file: str) -> Callable[[], Codec]:
    """Broadcast the tokenizer definition so that executors do not need access to the file."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_tokenizer(json.loads(definition))
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    return lambda: _get_cached_codec(broadcast_definition.value)
