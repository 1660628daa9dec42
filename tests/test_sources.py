"""Tests for reading inputs, materializing intermediate tables and publishing releases."""

import random
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfline import model
from shelfline.errors import MissingInputError, PublishConflictError, ShelflineError
from shelfline.session import literal_frame
from shelfline.sources.csv_files import LINE_BREAKS_SETTING, read_csv
from shelfline.sources.publishing import Output
from shelfline.sources.scratch import Scratch, get_shared_folder
from shelfline.sources.tables import Tables, open_tables, read_table
from tests.support import assert_same_rows, collect_as_dict, read_csv_lines, local_path


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path), "job")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_columns_are_matched_by_header_and_cast_to_schema(
    spark, tmp_path, line_end
):
    lines = [
        "\ufeffsupplier_id,note,reliability_score,supplier_name,category,avg_lead_time_days",
        '007,ignored,0.5,"Birch, ""Old""\nMill", Tea ,3',
    ]
    (tmp_path / "suppliers.csv").write_bytes((line_end.join(lines) + line_end).encode())
    rows = read_table(spark, str(tmp_path), model.SUPPLIERS).collect()
    assert rows == [("007", 'Birch, "Old"\nMill', " Tea ", 3, 0.5)]


def test_missing_table_error_names_upstream_job(spark, tmp_path):
    with pytest.raises(MissingInputError, match="inventory .* warehouse_load"):
        read_table(spark, str(tmp_path), model.INVENTORY)


def test_missing_column_error_names_the_column(spark, tmp_path):
    (tmp_path / "stores.csv").write_text(
        "store_id,store_name,store_type\nS1,Quay,Corner\n"
    )
    with pytest.raises(
        MissingInputError, match="stores lacks the required columns region"
    ):
        read_table(spark, str(tmp_path), model.STORES)


def test_csv_row_with_too_few_fields_fails_the_read(spark, tmp_path):
    (tmp_path / "stores.csv").write_text(
        "store_id,store_name,region,store_type\nS1,Quay\n"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_table(spark, str(tmp_path), model.STORES)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path, line_end):
    lines = ["store_id,store_name,region,store_type"]
    lines += [f'S{number},"Quay, East",North,Corner' for number in range(2000)]
    (tmp_path / "stores.csv").write_bytes(line_end.join(lines).encode())
    session = spark.newSession()
    session.conf.set(LINE_BREAKS_SETTING, "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    df = read_csv(session, str(tmp_path / "stores.csv"), model.STORES_RAW)
    assert df.rdd.getNumPartitions() > 5
    expected = [
        (f"S{number}", "Quay, East", "North", "Corner") for number in range(2000)
    ]
    assert_same_rows(df.collect(), expected)


def test_tables_from_any_source_conform_to_declared_schema(spark):
    source_df = spark.sql(
        "SELECT 'x' AS note, '0.5' AS reliability_score, 3L AS avg_lead_time_days,"
        " 'Tea' AS category, 'Mill' AS supplier_name, 7 AS supplier_id"
    )
    assert Tables(lambda _table: source_df).suppliers.collect() == [
        ("7", "Mill", "Tea", 3, 0.5)
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, output):
    # Synthetic text chosen to stress CSV quoting, escaping and encoding.
    tokens = [
        *"a ,\"'\n\r\t\\#\0é",
        "\r\n",
        "\N{BYTE ORDER MARK}",
        "\N{GRINNING FACE}",
        "\x85",
    ]
    rng = random.Random(1)

    def make_value():
        if rng.random() < 0.2:
            return None
        return "".join(rng.choices(tokens, k=rng.randint(0, 4)))

    rows = [(make_value(), make_value(), make_value()) for _ in range(5000)] + [
        ("a", "b", "c"),
        (None, None, None),
    ]
    df = literal_frame(spark, rows, "a string, b string, c string").repartition(3)
    assert_same_rows(output.draft().write_csv("t", df).collect(), rows)


def test_csv_numbers_have_fixed_decimals_and_nulls_are_empty(spark, output):
    rows = [(0.0, Decimal("5")), (1e-9, None), (1.5e10, None)]
    draft = output.draft()
    draft.write_csv(
        "t", literal_frame(spark, rows, "rate double, cost decimal(9,2)"), {"rate": 8}
    )
    expected = ["rate,cost", "0.00000000,5.00", "0.00000000,", "15000000000.00000000,"]
    assert read_csv_lines(draft, "t") == expected


def test_draft_is_not_visible_until_published(spark, output):
    with pytest.raises(MissingInputError, match="run job first"):
        output.current()
    first = output.draft()
    first.write("t", spark.range(1))
    first.publish()

    abandoned = output.draft()
    abandoned.write("t", spark.range(2))
    assert output.current().read("t").count() == 1
    assert output.unused_folders() == []

    last = output.draft()
    last.write("t", spark.range(3))
    last.publish()
    assert output.current().read("t").count() == 3
    assert output.unused_folders() == [str(first.path), str(abandoned.path)]
    assert output.superseded_manifests() == [f"{output.path}/_published/000001.json"]


def test_concurrent_publish_raises_conflict(output):
    slower, faster = output.draft(), output.draft()
    faster.publish()
    with pytest.raises(PublishConflictError):
        slower.publish()


def publish_amendment(output, rows, replacing=()):
    draft = output.draft(amend=True)
    draft.compact()
    df = literal_frame(output.spark, rows, "month string, n int")
    draft.write_parts("t", df, F.col("month"), replacing)
    return draft.publish()


def test_amendment_overwrites_only_specified_partitions(output):
    first = publish_amendment(output, [("2025-01", 1), ("2025-02", 2), ("2025-03", 3)])
    second = publish_amendment(
        output, [("2025-02", 20)], replacing=["2025-02", "2025-03"]
    )
    assert collect_as_dict(second.read("t"), "month", "n") == {
        "2025-01": 1,
        "2025-02": 20,
    }
    assert second.folders("t", ["2025-01"]) == first.folders("t", ["2025-01"])
    assert first.read("t").count() == 3
    assert output.unused_folders() == []


def test_partition_is_compacted_after_repeated_appends(output, monkeypatch):
    monkeypatch.setattr("shelfline.sources.publishing._MAX_FOLDERS_PER_PART", 3)
    releases = [publish_amendment(output, [("2025-01", number)]) for number in range(4)]
    assert [len(release.folders("t")) for release in releases] == [1, 2, 3, 2]
    assert sorted(row.n for row in releases[-1].read("t").collect()) == [0, 1, 2, 3]
    assert len(output.unused_folders()) == 3


def test_published_output_can_be_opened_as_input(spark, output):
    draft = output.draft()
    stores = literal_frame(
        spark, [("S1", "Quay", "North", "Corner")], model.STORES.schema
    )
    draft.write("stores", stores)
    draft.publish()
    assert open_tables(spark, f"{output.path}/").stores.first().store_name == "Quay"


def test_scratch_store_uses_shared_dir_and_deletes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = Scratch(spark).keep(spark.range(2))
    with Scratch(spark) as scratch:
        file = local_path(scratch.keep(spark.range(1)).inputFiles()[0])
        assert file.exists() and file.is_relative_to(shared_dir)
    assert not file.exists()
    assert retained_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ShelflineError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
