"""One current store, customer, film and inventory table from all stores' workbooks."""

from __future__ import annotations

import logging
import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrent import specs
from tidyrent.functions import rules
from tidyrent.operators.cleaning import clean_table, with_standard_times
from tidyrent.plans.pipeline import decode_workbooks, per_table
from tidyrent.sinks import parquet
from tidyrent.sources import workbooks

log = logging.getLogger(__name__)

MASTER_TABLES = (specs.STORE, specs.CUSTOMER, specs.FILM, specs.INVENTORY)
# Names that no sheet's column has.
FILE, VERSIONS, FILES = "_file", "versions", "files"


def current_rows(clean: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """The row of each key that was updated last, with versions, the number of
    different rows of the key, and files, the number of files that hold it.

    clean: different rows of each file, with the file's path in `_file`. Long
    texts are compared by two hashes.
    """
    names = [c for c in clean.columns if c != FILE]
    row = F.struct(*[part for c in names for part in (
        (F.xxhash64(c), F.xxhash64(F.lit(1), c), F.col(c).isNull()) if c in spec.long_texts else (F.col(c),))])
    latest = F.max_by(F.struct(*names), F.struct("last_update")).alias("_row")
    kept = clean.groupBy(F.col(spec.key).alias("_key")).agg(
        latest, F.count_distinct(row).alias(VERSIONS), F.count_distinct(FILE).alias(FILES))
    return kept.select("_row.*", VERSIONS, FILES)


def merge_master_data(files: DataFrame, out_root: str, missing_words: frozenset[str] | None = None,
                      time_pattern: str = rules.TIME_PATTERN) -> DataFrame:
    """Merge the master sheets of all workbooks into one table for each name,
    with one row per key, below out_root.

    Cells that hold exactly one of missing_words are null; times are written in
    time_pattern. Files and sheets that cannot be read are listed in
    `unreadable`. Returns for each table and key when its current row was
    updated, and how many versions and files there were.
    """
    started = time.monotonic()
    spark = files.sparkSession
    decoded = decode_workbooks(files, tuple(t.name for t in MASTER_TABLES), out_root, missing_words)

    def merge(spec: specs.TableSpec) -> DataFrame:
        raw = workbooks.sheet_table(decoded, spec.name, with_path=FILE)
        clean = clean_table(with_standard_times(raw, spec, time_pattern), spec)
        parquet.overwrite(current_rows(clean, spec), f"{out_root}/{spec.name}", spec.name)
        return spark.read.parquet(f"{out_root}/{spec.name}").select(
            F.lit(spec.name).alias("table_name"), F.col(spec.key).cast("bigint").alias("key_value"),
            "last_update", VERSIONS, FILES)

    merged = per_table(merge, list(MASTER_TABLES))
    log.info("merging the master data took %.1f s", time.monotonic() - started)
    return reduce(DataFrame.unionByName, merged.values())
