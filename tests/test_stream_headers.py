"""Rental streams over files with padded headers or a missing column."""

import pytest
from pyspark.sql import functions as F

from tidyrent import specs
from tidyrent.operators.cleaning import clean_table
from tidyrent.streaming import rentals
from conftest import data_dir


def test_padded_headers_give_the_batch_result(spark, scratch_dir):
    sheet = spark.read.parquet(f"{data_dir('sf0.001')}/rental_sheet.parquet")
    padded = sheet.select([F.col(c).alias(f" {c} ") for c in sheet.columns]).repartition(5)
    padded.write.parquet(f"{scratch_dir}/in")
    rentals.run_clean_sink(rentals.rental_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/state")
    got, expected = spark.read.parquet(f"{scratch_dir}/out"), clean_table(sheet, specs.RENTAL)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected.select(got.columns)).isEmpty()


def test_missing_column_is_named(spark, scratch_dir):
    spark.createDataFrame([("1",)], "rental_id string").write.parquet(f"{scratch_dir}/in")
    with pytest.raises(ValueError, match="return_date"):
        rentals.clean_stream(rentals.rental_stream(spark, f"{scratch_dir}/in"))
