"""Store feature rows as separate CSV tables with a shared join key, for analysts and downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from churnloom.config import KEY, LABEL, SCORE
from churnloom.encoding.spec import FeatureSpec
from churnloom.operators.reshape import normalize_types
from churnloom.session import run_concurrently
from churnloom.sources.csv_files import read_csv, write_csv
from churnloom.sources.folders import Folder

OUTCOME_SCHEMAS = {
    "labels": f"{KEY} string, {LABEL} int",
    "scores": f"{KEY} string, {SCORE} double",
}


def split_columns(columns: Sequence[str], spec: FeatureSpec) -> dict[str, list[str]]:
    """Map each output table to its columns, key first. Tables with no non-key columns are omitted."""
    feature_names = spec.names()
    columns_by_table = {
        "features": feature_names,
        "unused_features": [
            name for name in columns if name not in (*feature_names, KEY, LABEL, SCORE)
        ],
        "labels": [name for name in columns if name == LABEL],
        "scores": [name for name in columns if name == SCORE],
    }
    return {table: [KEY, *names] for table, names in columns_by_table.items() if names}


def write_keyed_tables(
    df: DataFrame, spec: FeatureSpec, folder: Folder, partition_by: Sequence[str] = ()
) -> None:
    """Write the spec's features, unused columns, labels and any scores as separate tables."""
    spec.require(df)
    df = normalize_types(df, nominal=())
    columns_by_table = split_columns(
        [name for name in df.columns if name not in partition_by], spec
    )
    tables = {
        table: df.select(*names, *partition_by)
        for table, names in columns_by_table.items()
    }
    write_tables(tables, folder, partition_by)


def read_keyed_tables(
    folder: Folder, spec: FeatureSpec, schema: StructType
) -> DataFrame:
    """Read the tables written by `write_keyed_tables` and join them into a DataFrame matching `schema`."""
    tables = [
        read_csv(
            folder.partition(table=table), StructType([schema[name] for name in names])
        )
        for table, names in split_columns(schema.names, spec).items()
    ]
    return join_on_key(tables).select(*schema.names)


def join_on_key(tables: Sequence[DataFrame], within: Sequence[str] = ()) -> DataFrame:
    """Join tables one-to-one on the key and `within` columns, restoring empty keys that CSV reads as null."""
    keyed_dfs = [table.fillna({KEY: ""}) for table in tables]
    return reduce(lambda left, right: left.join(right, [KEY, *within]), keyed_dfs)


def write_tables(
    tables: Mapping[str, DataFrame], folder: Folder, partition_by: Sequence[str] = ()
) -> None:
    """Write the tables concurrently as CSV, each to `table=<name>` under `folder`."""
    writes = [
        partial(write_csv, df, folder.partition(table=name), partition_by)
        for name, df in tables.items()
    ]
    run_concurrently(folder.spark, writes)
