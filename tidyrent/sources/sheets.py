"""Raw sheet tables stored as Parquet, one table per sheet.

Every column is read as text: cleaning decides types, never the reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrent import specs
from tidyrent.operators.cleaning import clean_table, distinct_passing, latest_passing


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_sheet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The raw sheet of one of the five tables, every column cast to text."""
    df = read_table(spark, folder, specs.BY_NAME[table].sheet)
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


CLEAN_DIR_SETTING = "spark.tidyrent.clean.dir"


def published_clean(spark: SparkSession, table: str) -> DataFrame | None:
    """The published clean copy of a table, when the session names a folder
    of them (`spark.tidyrent.clean.dir`, as a batch run writes it)."""
    root = spark.conf.get(CLEAN_DIR_SETTING, None)
    if not root:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/{table}")


def read_clean(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The clean version of one table: its published copy when the session
    names one (typed Parquet, so scans prune columns and push filters),
    otherwise cleaned from its raw sheet."""
    published = published_clean(spark, table)
    if published is not None:
        return published
    return clean_table(read_sheet(spark, folder, table), specs.BY_NAME[table])


def read_distinct(spark: SparkSession, folder: str, table: str, *columns: str, **derived: Column) -> DataFrame:
    """Distinct typed tuples of some columns of a sheet's rule-passing rows,
    and of values derived from them, for questions whose answer does not depend
    on repeated rows."""
    published = published_clean(spark, table)
    if published is not None:
        return published.select(*columns, *[value.alias(name) for name, value in derived.items()]).distinct()
    return distinct_passing(read_sheet(spark, folder, table), specs.BY_NAME[table], list(columns), **derived)


def read_latest(spark: SparkSession, folder: str, table: str, key: str, time: str) -> DataFrame:
    """The latest value of a time column per key of a clean table."""
    published = published_clean(spark, table)
    if published is not None:
        return published.groupBy(key).agg(F.max(time).alias(time))
    return latest_passing(read_sheet(spark, folder, table), specs.BY_NAME[table], key, time)
