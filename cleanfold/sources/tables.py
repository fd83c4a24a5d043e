"""Reading the stored tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder \
        else f"{folder.rstrip('/')}/{name}.parquet"


def table_pattern(folder: str, name: str) -> str:
    """A pattern that only the table's path matches: streams take one for a table in a single file as well as for a folder of files."""
    return f"{table_path(folder, name)[:-1]}[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables (``{folder}/{name}.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)
