"""Tests for the corpus queries on the sample tables and on empty tables."""

import re
from hashlib import sha256
from statistics import mean
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfline.llm import queries, statements
from tests.llm.support import collect_by_id, needs_tokenizers
from tests.support import assert_same_rows

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
QUERIES = (
    queries.toxicity_scores,
    queries.benchmark_contamination,
    pytest.param(queries.token_digests, marks=needs_tokenizers),
    queries.near_duplicate_groups,
    queries.url_verdicts,
    queries.language_predictions,
    queries.shard_manifest,
    queries.nearest_vectors,
    queries.quality_grades,
    queries.repeated_passages,
)


def values(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.nearest_vectors, statements.NEAREST_VECTORS_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=["url_verdicts", "nearest_vectors", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        actual = query(spark, sample_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())


@needs_tokenizers
def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    expected = []
    for doc_id, text in values(sample_dir, "documents", "text").items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(part.encode()).hexdigest() for part in digest_inputs),
            )
        )
    assert_same_rows(queries.token_digests(spark, sample_dir).collect(), expected)


def test_near_duplicate_fingerprints_share_a_component(spark, sample_dir):
    actual = collect_by_id(queries.near_duplicate_groups(spark, sample_dir))
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in actual.values())
    fingerprints = [
        (int(row.fingerprint, 16), row.component_id) for row in actual.values()
    ]
    assert all(
        x == y
        for a, x in fingerprints
        for b, y in fingerprints
        if (a ^ b).bit_count() <= 3
    )
    assert all(
        actual[component_id].component_id == component_id
        for _, component_id in fingerprints
    )


def test_contamination_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    def read_normalized_texts(table: str) -> dict:
        texts = values(sample_dir, table, "text")
        return {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text in texts.items()
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        key
        for key, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    contaminated_df = queries.benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    assert collect_by_id(contaminated_df).keys() == expected != set()


@pytest.mark.parametrize(
    ("query", "predicted", "truth", "fold", "accuracy"),
    [
        (
            queries.language_predictions,
            "lang_pred",
            ("documents", "lang"),
            (1, 3),
            0.98,
        ),
        (queries.toxicity_scores, "predicted", ("labels", "toxic"), (0, 5), 0.92),
        (queries.quality_grades, "keep", ("labels", "quality"), (0, 5), 0.95),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, sample_dir, query, predicted, truth, fold, accuracy
):
    actual = collect_by_id(query(spark, sample_dir))
    labels = values(sample_dir, *truth)
    assert actual.keys() == values(sample_dir, "documents", "text").keys()
    held_out_fold, num_folds = fold
    expected_held_out = {
        key: crc32(b"%d" % key) % num_folds == held_out_fold for key in actual
    }
    assert {key: row.held_out for key, row in actual.items()} == expected_held_out
    is_correct = [
        actual[key][predicted] == label
        for key, label in labels.items()
        if actual[key].held_out
    ]
    assert mean(is_correct) >= accuracy


def test_manifest_covers_all_documents_and_balances_eight_shards(spark, sample_dir):
    manifest = queries.shard_manifest(spark, sample_dir).collect()
    texts = {
        key: text.encode()
        for key, text in values(sample_dir, "documents", "text").items()
    }
    expected = [(key, len(text) + 1, crc32(text)) for key, text in texts.items()]
    assert_same_rows([row[:3] for row in manifest], expected)
    shard_sizes = [
        sum(row["size"] for row in manifest if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) < 1.1 * mean(shard_sizes)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path, query):
    for table in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
