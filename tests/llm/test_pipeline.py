import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from shelfline.llm.queries import get_tokenizer_path
from shelfline.session import literal_frame
from tests.llm.support import (
    assert_columns_unchanged,
    collect_by_id,
    documents,
    needs_tokenizers,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

pytestmark = needs_tokenizers

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)
CONFLICTING_COLUMNS = (
    "n_words n_removed matches lang_pred fingerprint _row _text emptied".split()
)
STAGES = dict(corpus_pipeline.STAGES)


def make_corpus(spark, rows):
    corpus_rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text, lang in rows
    ]
    return documents(spark, corpus_rows, "lang string, source string, n_chars bigint")


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = literal_frame(spark, [(1, ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, folder):
    clean_rows = [
        (n, generate_text(n, 300, lang), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 4)
    ]
    clean_rows += [
        (20, f"{generate_text(20, 200)}\n{PASSAGE}", "aa"),
        (21, generate_text(21, 50, "bb"), None),
    ]
    dirty_rows = [
        (30, None, "aa"),
        (31, "12 34 56", "bb"),
        (32, "совсем другой язык " * 9, None),
        (33, clean_rows[0][1], "aa"),
        (34, clean_rows[3][1] + " kaki", "aa"),
        (35, f"{PASSAGE}\n{generate_text(35, 200)}", "aa"),
        (36, PASSAGE, "aa"),
        (37, f"{generate_text(37, 100)} {ITEM}.", "aa"),
    ]
    make_corpus(spark, clean_rows + dirty_rows).write.parquet(
        f"{folder}/documents.parquet"
    )

    actual = collect_by_id(corpus_pipeline.run(spark, folder))
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = {doc_id: text for doc_id, text, _ in clean_rows} | {
        35: generate_text(35, 200)
    }
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected
    for row in actual.values():
        token_ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        assert (row.n_chars, row.token_ids, row.n_tokens) == (
            len(row.text),
            token_ids,
            len(token_ids),
        )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [3, 4, 4, None]),
        ("near_dedup", [1, 3, 4, None]),
        ("substring_dedup", [1, 2, 3, 4, 4, None]),
        ("decontamination", [1, 2, 3, 4, 4, None]),
        ("bpe_encoding", [1, 2, 3, 4, 4, None]),
    ],
)
def test_stage_handles_edge_case_rows_column_conflicts_and_task_retries(
    spark, folder, name, kept_ids
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    rows = [
        (1, None, None),
        (2, "", "aa"),
        (3, generate_text(3, 80_000), "aa"),
        (None, generate_text(5, 70), "aa"),
    ]
    docs = make_corpus(spark, [*rows, *[(4, generate_text(4, 70), "aa")] * 2]).coalesce(
        1
    )
    docs = with_conflicting_columns(
        docs.mapInArrow(fail_first_attempt, docs.schema), *CONFLICTING_COLUMNS
    )
    result_df = STAGES[name](spark, docs, folder)
    assert result_df.dtypes[: None if name != "bpe_encoding" else -2] == docs.dtypes
    actual = result_df.collect()
    assert_same_rows([row[:1] for row in actual], [(doc_id,) for doc_id in kept_ids])
    assert_columns_unchanged(actual, *CONFLICTING_COLUMNS)


def test_empty_corpus_returns_no_rows(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
