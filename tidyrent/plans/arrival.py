"""How late rental rows arrive in an export.

A row arrives late when an earlier row of the export (by file and position in
the file) already carried a later rental date. That needs the running maximum
of rental_date in arrival order, computed as a scan in levels so no task sees
more than one block of rows: blocks of consecutive rows get their own
maximum, windows over the block summaries of each file and over one summary
per file give the maximum of everything earlier, and a window inside each
block finishes the running maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyrent.functions import rules
from tidyrent.functions.time import hours_between

BLOCK_ROWS = 100_000


def with_arrival_order(raw: DataFrame) -> DataFrame:
    """Raw rows with their file and position, from Parquet's row index."""
    return raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    )


def late_arrivals(ordered: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows whose rental date precedes the latest rental date seen before them.

    Input: raw rental rows with `_file` and `_pos`. Output: file, position,
    rental_id and rental_date as typed by the rules, the latest earlier rental
    date, and how many hours earlier than it the row's date lies.

    Three levels keep every window small: rows inside a block, blocks inside
    a file, and one summary row per file for the files that came before.
    """
    rows = ordered.select(
        "_file", "_pos",
        rules.int_value("rental_id").alias("rental_id"),
        rules.timestamp_value("rental_date").alias("rental_date"),
        F.floor(F.col("_pos") / block_rows).alias("_block"),
    )
    earlier = Window.unboundedPreceding
    blocks = rows.groupBy("_file", "_block").agg(F.max("rental_date").alias("_block_max"))
    files = blocks.groupBy("_file").agg(F.max("_block_max").alias("_file_max"))
    files = files.select(
        "_file", F.max("_file_max").over(Window.orderBy("_file").rowsBetween(earlier, -1)).alias("_prior_files")
    )
    in_file = Window.partitionBy("_file").orderBy("_block").rowsBetween(earlier, -1)
    blocks = blocks.join(files, "_file").select(
        "_file", "_block",
        F.greatest(F.max("_block_max").over(in_file), F.col("_prior_files")).alias("_prior_blocks"),
    )
    in_block = Window.partitionBy("_file", "_block").orderBy("_pos").rowsBetween(earlier, -1)
    scanned = rows.join(blocks, ["_file", "_block"]).withColumn(
        "latest_before", F.greatest(F.max("rental_date").over(in_block), F.col("_prior_blocks"))
    )
    return scanned.filter(F.col("rental_date") < F.col("latest_before")).select(
        F.col("_file").alias("file"),
        F.col("_pos").alias("position"),
        "rental_id",
        "rental_date",
        "latest_before",
        hours_between(F.col("rental_date"), F.col("latest_before")).alias("hours_late"),
    )
