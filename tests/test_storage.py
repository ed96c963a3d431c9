"""Test that files and versioned tables round-trip, and that failed writes leave existing data intact."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from churnloom.encoding.spec import FeatureSpec
from churnloom.sources.keyed_files import read_keyed_tables, write_keyed_tables
from churnloom.sources.scratch import create_local_dataframe, shared_folder
from churnloom.sources.stored_table import VersionedTable
from churnloom.sources.warehouse import Warehouse
from tests.builders import EDGE_CASE_STRINGS
from tests.comparison import assert_same_rows


def sum_amounts_by_key(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def amounts(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, amount long")


def test_keyed_files_round_trip(spark, folder):
    # Synthetic strings that commonly break CSV readers.
    texts = [
        *EDGE_CASE_STRINGS,
        "01234",
        '"',
        '""',
        "\\",
        '\\"',
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\ufeff",
        "\0",
        "null",
    ]
    texts += ["NaN", " padded ", "'", "x" * 100_000]
    numbers = [0.1 + 0.2, 1e-300, -1.7976931348623157e308, float("inf"), None]
    rows = [
        (text, text, numbers[n % 5], date(2020, 1, 1 + n), text, n % 2)
        for n, text in enumerate(texts)
    ]
    schema = "features_id string, zip string, amount double, day date, note string, quit_plan int"
    df = create_local_dataframe(spark, rows, schema)
    spec = FeatureSpec.of(interval=["amount"], nominal=["zip"])

    write_keyed_tables(df, spec, folder)
    expected = [
        (key, *(None if value == "" else value for value in values))
        for key, *values in rows
    ]
    assert sorted(read_keyed_tables(folder, spec, df.schema).collect()) == sorted(
        expected
    )
    headers = {
        file.parent.name: file.read_text().split("\n")[0]
        for file in Path(folder.path).rglob("*.csv")
    }
    assert headers == {
        "table=features": "features_id,amount,zip",
        "table=unused_features": "features_id,day,note",
        "table=labels": "features_id,quit_plan",
    }


@pytest.mark.parametrize("max_parts", [1, 3])
def test_merges_accumulate_regardless_of_compaction_frequency(spark, folder, max_parts):
    table = VersionedTable(folder, sum_amounts_by_key, max_parts)
    for batch_id in range(1, 6):
        table.merge(
            amounts(spark, ("all", 1), ("all", 1), (f"own {batch_id}", batch_id)),
            progress=batch_id,
        )
    reopened = VersionedTable(folder, sum_amounts_by_key, max_parts)
    assert_same_rows(
        reopened.read().collect(),
        [("all", 10), *((f"own {n}", n) for n in range(1, 6))],
    )
    assert reopened.progress == 5
    assert len(folder.names("part-*")) == 2


def test_commit_metadata_stays_small_as_table_grows(spark, folder):
    table = VersionedTable(folder, max_parts=3)
    for amount in range(10):
        table.append(amounts(spark, ("a", amount)))
    commit_log = folder / "_commits"
    assert [
        len(commit_log.read_note(name)["parts"]) for name in commit_log.names()
    ] == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert sorted(row.amount for row in table.read().collect()) == list(range(10))


def test_failed_merge_leaves_table_unchanged(spark, folder):
    table = VersionedTable(folder, sum_amounts_by_key)
    table.merge(amounts(spark, ("a", 1)), progress="first")
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(9).selectExpr("'a' AS key", "10 div (id - 5) AS amount"),
            progress="second",
        )
    assert (table.read().collect(), table.progress) == ([("a", 1)], "first")


def test_replace_preserves_files_from_previous_run(spark, folder):
    VersionedTable(folder).replace(amounts(spark, ("a", 0)))
    (previous_part,) = folder.names("part-*")
    table = VersionedTable(folder)
    for amount in (1, 2, 3):
        table.replace(amounts(spark, ("a", amount)))
    assert previous_part in folder.names() and table.read().collect() == [("a", 3)]


def test_metadata_file_cannot_be_overwritten(folder):
    assert folder.read_note("note.json") is None
    folder.write_note("note.json", {"é": [1]})
    with pytest.raises(FileExistsError):
        folder.write_note("note.json", {})
    assert folder.read_note("note.json") == {"é": [1]}


def test_catalog_tables_conform_to_declared_schemas(spark):
    members_df = spark.sql(
        "SELECT 'M1' AS member_id, 1 AS member_key, date(NULL) AS date_of_death, 0 AS extra"
    )
    members_df.createOrReplaceGlobalTempView("member_dim")
    actual_df = Warehouse.from_catalog(spark, "global_temp").table("member_dim")
    assert actual_df.dtypes == [
        ("member_key", "bigint"),
        ("member_id", "string"),
        ("date_of_death", "date"),
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
