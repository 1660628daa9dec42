import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfline.llm import bpe
from shelfline.llm.prefix_bpe import PrefixEncoder
from shelfline.session import literal_frame
from tests.llm.support import (
    assert_columns_unchanged,
    documents,
    needs_tokenizers,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

pytestmark = needs_tokenizers

EDGE_CASE_TEXTS = [
    "",
    " \n\t ",
    "It's  THEIR'S: 12,345.6!!\r\n\n  next\xa0 \u2003 line\x1c\x85 end ",
    "ΟΔΟΣ İstanbul e\u0301 \u0301x 한글 漢字 🙂🙂 \x00",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "a" * 5000 + " " + "ab" * 3000 + " " + "!" * 999,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def codec(tokenizer_file) -> bpe.Codec:
    return bpe.Codec(Path(tokenizer_file).read_text(encoding="utf-8"))


def round_trip_with_library(
    library: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def assert_matches_library(
    codec: bpe.Codec, library: Tokenizer, texts: list[str]
) -> None:
    ids = codec.encode(pa.array(texts, pa.string()))
    actual = zip(ids.to_pylist(), codec.decode(ids).to_pylist())
    assert list(actual) == [round_trip_with_library(library, text) for text in texts]


@pytest.mark.parametrize("seed", range(30))
def test_prefix_encoder_matches_rank_based_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "a$", "b$"]
    merges = []
    while len(merges) < 14:
        left = rng.choice([t for t in tokens if "$" not in t])
        right = rng.choice(tokens)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)

    def encode_by_rank(word: str) -> list[int]:
        parts = [*word[:-1], word[-1] + "$"]
        while candidates := [
            (merges.index(p), n) for n, p in enumerate(pairwise(parts)) if p in merges
        ]:
            _, pos = min(candidates)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return list(map(tokens.index, parts))

    words = [
        "".join(letters)
        for size in range(1, 9)
        for letters in product("ab", repeat=size)
    ]
    encoder = PrefixEncoder({token: n for n, token in enumerate(tokens)}, merges, "$")
    assert encoder.encode(words) == {word: encode_by_rank(word) for word in words}


text_fragments = st.sampled_from(
    [" ", "  ", "\n", "\xa0", "'s", "the", "Ab", "é", "7", "<|endoftext|>"]
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(text_fragments | st.text(max_size=4), max_size=12).map("".join),
        max_size=4,
    )
)
def test_codec_matches_library_on_arbitrary_text(codec, library, texts):
    assert_matches_library(codec, library, texts)


def test_chunk_cache_eviction_does_not_change_output(codec, library, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 2000)
    for seed in range(6):
        assert_matches_library(
            codec, library, [generate_text(seed, 400, "bb"), *EDGE_CASE_TEXTS[:5]]
        )


def test_dataframe_round_trip_matches_library_on_edge_cases(
    spark, tokenizer_file, library
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (7, generate_text(1, 60_000, "cc")),
        *[(8, "twice")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids", "_computed")
    result = bpe.decode_ids(
        bpe.encode_texts(docs, tokenizer_file), tokenizer_file
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.token_ids, row.decoded) for row in result],
        [(doc_id, *round_trip_with_library(library, text)) for doc_id, text in rows],
    )
    assert_columns_unchanged(result, "_computed")


def test_decode_skips_null_and_invalid_token_ids(spark, tokenizer_file, library):
    rows = [([5, None, -1, 99_999, 200, 700],), (None,), ([],)]
    decoded = bpe.decode_ids(
        literal_frame(spark, rows, "token_ids array<int>"), tokenizer_file
    )
    assert [row.decoded for row in decoded.collect()] == [
        library.decode([5, 200, 700]),
        "",
        "",
    ]


def test_rejects_unsupported_tokenizer_config(tokenizer_file):
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain BPE"):
        bpe.Codec(json.dumps(config))
