"""Workbook files as a stream: decode new files once, clean, append per table.

New listings are picked up by the file stream source, and the paths seen are
kept as state, so each path is handled once also across restarts. Each file is
decoded once, on the executors; the five sheets are cleaned by the rules of
their recipes into one stream of rows tagged with their table
(one struct column per table), and a stateful `dropDuplicates` keeps every
equal clean row once across all files. Each micro-batch writes its rows per
table into `<out>/<table>/batch_id=<n>`, replaced if the batch is replayed,
together with the per-file sheet markers that report missing sheets.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrent import specs
from tidyrent.operators.cleaning import passes, typed_value
from tidyrent.sources import workbooks
from tidyrent.streaming.rentals import _exists, _run, parquet_stream

log = logging.getLogger(__name__)

MARKERS = "files"


def tagged_clean_rows(decoded: DataFrame) -> DataFrame:
    """Clean rows of all five sheets plus one marker per (file, sheet), as
    (kind, path, sheet, present, store, customer, film, inventory, rental).

    One projection types the rows of all sheets, so a file is decoded once.
    Rejected rows are blanked, not filtered: a filter would be pushed below the
    projection and evaluate every rule again.
    """
    marker = F.col("row_num").isNull()

    def typed(spec: specs.TableSpec) -> Column:
        cells = {c: F.col("cells").getItem(c) for c in spec.names}
        cells |= {c: F.coalesce(cells[c], F.lit(value)) for c, value in spec.fill_nulls.items()}
        values = F.struct(*[typed_value(c.rule, cells[c.name]).alias(c.name) for c in spec.columns])
        return F.when(~marker & (F.col("sheet") == spec.name), values).alias(spec.name)

    def valid(spec: specs.TableSpec) -> Column:
        checks = [passes(c.rule, F.col(spec.name)[c.name]) for c in spec.columns]
        return reduce(Column.__and__, [c for c in checks if c is not None], F.col(spec.name).isNotNull())

    rows = decoded.select("path", "sheet", "present", marker.alias("marker"), *[typed(spec) for spec in specs.TABLES])
    return rows.select(
        F.when(F.col("marker"), MARKERS).otherwise(F.col("sheet")).alias("kind"),
        *[F.when(F.col("marker"), F.col(c)).alias(c) for c in ("path", "sheet", "present")],
        *[F.when(valid(spec), F.col(spec.name)).alias(spec.name) for spec in specs.TABLES])


def run_ingest(files: DataFrame, out: str, checkpoint: str) -> None:
    """Process every new file of the stream until none is left. A path that is
    listed again, also after a restart, is not decoded again."""
    rows = tagged_clean_rows(workbooks.decode_files(files.dropDuplicates(["path"]))).dropDuplicates()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            markers = batch.filter(F.col("kind") == MARKERS).select("path", "sheet", "present")
            markers.write.mode("overwrite").parquet(f"{out}/{MARKERS}/batch_id={batch_id}")
            missing = markers.filter(~F.col("present")).count()
            if missing:
                log.warning("batch %d: %d (file, sheet) pairs missing; listed in %s/%s", batch_id, missing, out, MARKERS)
            for spec in specs.TABLES:
                part = batch.filter(F.col(spec.name).isNotNull()).select(f"{spec.name}.*")
                part.write.mode("overwrite").parquet(f"{out}/{spec.name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def ingest_report(spark: SparkSession, out: str) -> DataFrame:
    """Per table: distinct files processed and clean rows appended."""
    files = 0
    if _exists(spark, f"{out}/{MARKERS}"):
        files = spark.read.parquet(f"{out}/{MARKERS}").select("path").distinct().count()
    frames = []
    for spec in specs.TABLES:
        path = f"{out}/{spec.name}"
        if _exists(spark, path):
            rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("clean_rows"))
        else:
            rows = spark.range(1).select(F.lit(0).cast("bigint").alias("clean_rows"))
        frames.append(rows.select(F.lit(spec.name).alias("table_name"),
                                  F.lit(files).cast("bigint").alias("files_seen"), "clean_rows"))
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df


def file_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Workbook listings appearing under `source`."""
    return parquet_stream(spark, source, files_per_batch)
