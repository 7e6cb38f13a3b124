"""Counting laws of the audit, the quarantine and the key checks."""

from pyspark.sql import functions as F

from conftest import data_dir
from tidyrent import jobs, specs
from tidyrent.plans import quality
from tidyrent.sources.sheets import read_clean, read_sheet, read_table


def test_audit_balances_and_matches_clean_tables(spark):
    folder = data_dir("odd")
    audit = {r.table_name: r for r in jobs.row_count_audit(spark, folder).collect()}
    for t in specs.TABLES:
        a = audit[t.name]
        assert a.raw_rows == a.rejected_rows + a.duplicate_rows + a.clean_rows
        assert a.raw_rows == read_sheet(spark, folder, t.name).count()
        assert a.clean_rows == read_clean(spark, folder, t.name).count()


def test_quarantine_accounts_for_every_row(spark, scratch_dir):
    folder = data_dir("odd")
    rejected = jobs.rejected_rows_quarantine(spark, folder, scratch_dir)
    raw = read_sheet(spark, folder, "rental")
    from tidyrent.operators.cleaning import apply_rules
    passing = apply_rules(raw, specs.RENTAL).count()
    assert rejected.count() + passing == raw.count()
    assert rejected.filter(F.col("failed_column") == "staff_id").count() == 0


def test_primary_key_check_against_brute_force(spark):
    folder = data_dir("sf0.01")
    batch = [r.rental_id for r in read_clean(spark, folder, "rental").collect()]
    loaded = {r.rental_id for r in read_table(spark, folder, "loaded_rental").collect()}
    seen, repeated = set(), set()
    for k in batch:
        (repeated if k in seen else seen).add(k)
    expected = {(k, "repeated") for k in repeated} | {(k, "in_target") for k in seen if k in loaded}
    got = {(r.rental_id, r.reason) for r in jobs.primary_key_check(spark, folder).collect()}
    assert got == expected


def test_conflicting_keys_and_profile_shapes(spark):
    folder = data_dir("sf0.01")
    for r in jobs.conflicting_key_report(spark, folder).collect():
        assert r.versions >= 2
    profile = jobs.column_quality_profile(spark, folder).collect()
    assert len(profile) == sum(len(t.columns) for t in specs.TABLES)
    trims = {(t.name, c.name) for t in specs.TABLES for c in t.columns if c.rule in ("trim", "keep")}
    assert all(r.failed_cells == 0 for r in profile if (r.table_name, r.column_name) in trims)


def test_open_rentals_are_never_clean(spark):
    folder = data_dir("odd")
    open_ids = {r.rental_id for r in jobs.open_rentals(spark, folder).collect()}
    clean_ids = {r.rental_id for r in read_clean(spark, folder, "rental").collect()}
    assert open_ids and not open_ids & clean_ids


def test_key_check_names_every_reason_without_a_join(spark):
    batch = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (None,), (None,)], "rental_id int")
    target = spark.createDataFrame([(1,), (2,), (2,), (9,), (None,)], "rental_id bigint")
    found = quality.primary_key_violations(batch, target, "rental_id")
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, "in_target"), (1, "repeated"), (2, "in_target"), (3, "repeated"), (None, "null")]
    # Both sides' keys meet in one aggregate; a join would hold them once more.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
