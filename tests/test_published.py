"""Questions read published clean copies when the session names them."""

import pytest

from conftest import assert_same_rows, data_dir
from tidyrent import jobs
from tidyrent.operators import cleaning
from tidyrent.sources.sheets import CLEAN_DIR_SETTING


def test_questions_read_published_copies(spark, scratch_dir):
    folder = data_dir("sf0.01")
    jobs.publish_clean_parquet(spark, folder, scratch_dir).collect()
    names = ["top_priced_films", "top_customers", "films_never_rented", "monthly_active_customers"]
    direct = {n: getattr(jobs, n)(spark, folder).collect() for n in names}
    spark.conf.set(CLEAN_DIR_SETTING, scratch_dir)
    try:
        for n in names:
            df = getattr(jobs, n)(spark, folder)
            assert_same_rows(df.collect(), direct[n])
        plan = jobs.top_priced_films(spark, folder)._jdf.queryExecution().executedPlan().toString()
        schemas = [line[line.find("ReadSchema"):] for line in plan.splitlines() if "ReadSchema" in line]
        assert schemas and all("description" not in s and "film_id" not in s for s in schemas)
    finally:
        spark.conf.unset(CLEAN_DIR_SETTING)


def test_duplicates_go_and_only_their_rows_are_compared(spark):
    rows = [(i % 90, None if i % 7 else "a", 0.0 if i % 2 else -0.0) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, `b.c` string, d double")
    assert_same_rows(cleaning.drop_duplicate_rows(df).collect(), df.dropDuplicates().collect())
    assert cleaning.drop_duplicate_rows(df.limit(0)).isEmpty()


def test_removing_duplicates_moves_whole_rows_once(spark):
    df = spark.range(1000).selectExpr("cast(id % 400 as string) a", "cast(id % 200 as string) b")
    found = cleaning.drop_duplicate_rows(df)
    assert found.count() == 400
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_questions_do_not_shuffle_film_descriptions(spark):
    film = jobs.top_special_features(spark, data_dir("sf0.001"))
    film.collect()
    plan = film._jdf.queryExecution().executedPlan().toString()
    assert "first(description" not in plan and "xxhash64(description" in plan
