"""Data-quality jobs: where the raw exports are dirty and what a load would refuse.

All of them reuse the rule expressions of the recipes, so a row is counted as
rejected here exactly when the recipe drops it. Each table is scanned once per
job; counts come from aggregations with partial (map-side) aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyrent import specs
from tidyrent.functions import rules
from tidyrent.operators import cleaning


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Row counts


def table_audit(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """raw = rejected + duplicate + clean rows for one sheet, in one pass.

    These are the recipe's own groups of equal rows with their counts; texts
    that it tells apart by hashes are not shuffled here.
    """
    return cleaning.row_groups(raw, spec).agg(
        F.sum("_n").alias("raw_rows"),
        F.sum(F.when(~F.col("_ok"), F.col("_n")).otherwise(0)).alias("rejected_rows"),
        F.sum(F.when(F.col("_ok"), F.col("_n") - 1).otherwise(0)).alias("duplicate_rows"),
        F.count_if(F.col("_ok")).alias("clean_rows"),
    ).select(
        F.lit(spec.name).alias("table_name"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
    )


def row_count_audit(raws: dict[str, DataFrame]) -> DataFrame:
    return _union([table_audit(raws[t.name], t) for t in specs.TABLES if t.name in raws])


def column_profile(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Null, blank and rule-failing cells of every column of one sheet."""
    df = cleaning.trim_headers(raw)
    known = {c.name: c for c in spec.columns}
    aggs, names = [], []
    for i, name in enumerate(df.columns):
        col = F.col(name)
        rule = known[name].rule if name in known else specs.KEEP
        value = cleaning.typed_value(rule, col)
        check = cleaning.passes(rule, value)
        failed = F.count_if(col.isNotNull() & ~F.coalesce(check, F.lit(False))) if check is not None else F.lit(0)
        aggs += [
            F.count_if(col.isNull()).alias(f"n{i}"),
            F.count_if(rules.is_blank(col)).alias(f"b{i}"),
            failed.cast("bigint").alias(f"f{i}"),
        ]
        names.append(name)
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(spec.name).alias("table_name"),
            F.lit(n).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("null_cells"),
            F.col(f"b{i}").cast("bigint").alias("blank_cells"),
            F.col(f"f{i}").cast("bigint").alias("failed_cells"),
        )
        for i, n in enumerate(names)
    ])
    return counts.select(F.inline(rows))


def column_quality_profile(raws: dict[str, DataFrame]) -> DataFrame:
    return _union([column_profile(raws[t.name], t) for t in specs.TABLES if t.name in raws])


# ---------------------------------------------------------------------------
# Rejected rows


def annotate_failures(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Raw cells plus typed values and `failed_column`, the first rule that
    fails in the spec's column order (NULL when the row passes)."""
    df = cleaning.prepare(raw, spec)
    typed = [c.alias(f"_t_{name}") for c, name in zip(cleaning.typed_projection(df, spec), df.columns)]
    with_typed = df.select(*[F.col(c) for c in df.columns], *typed)
    first_fail = []
    for c in spec.columns:
        check = cleaning.passes(c.rule, F.col(f"_t_{c.name}"))
        if check is not None:
            first_fail.append(F.when(~F.coalesce(check, F.lit(False)), F.lit(c.name)))
    return with_typed.withColumn("failed_column", F.coalesce(*first_fail))


def rejected_rows(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Every raw row the recipe rejects, cells as read, with its first failing column."""
    annotated = annotate_failures(raw, spec)
    names = [c for c in annotated.columns if not c.startswith("_t_") and c != "failed_column"]
    return annotated.filter(F.col("failed_column").isNotNull()).select(*names, "failed_column")


def clean_from_annotated(annotated: DataFrame) -> DataFrame:
    typed = [c for c in annotated.columns if c.startswith("_t_")]
    return (
        annotated.filter(F.col("failed_column").isNull())
        .select([F.col(c).alias(c[3:]) for c in typed])
        .dropDuplicates()
    )


# ---------------------------------------------------------------------------
# Keys and references


def conflicting_keys(clean: dict[str, DataFrame]) -> DataFrame:
    """Keys holding two or more distinct clean rows, per table."""
    frames = []
    for t in specs.TABLES:
        if t.name in clean:
            frames.append(
                clean[t.name].groupBy(F.col(t.key).cast("bigint").alias("key_value"))
                .agg(F.count(F.lit(1)).alias("versions"))
                .filter(F.col("versions") >= 2)
                .select(F.lit(t.name).alias("table_name"), "key_value", "versions")
            )
    return _union(frames)


# (referring table, column, referenced table, column)
REFERENCES = (
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "customer", "customer_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("customer", "store_id", "store", "store_id"),
)


def orphan_references(clean: dict[str, DataFrame]) -> DataFrame:
    """Clean rows (and distinct values) whose reference matches no clean row.

    The referring side is first reduced to (value, rows) pairs, so a hot value
    is one row in the anti join.
    """
    frames = []
    for child, col, parent, key in REFERENCES:
        values = clean[child].groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        targets = clean[parent].select(F.col(key).alias("v")).distinct()
        orphans = values.join(targets, "v", "left_anti")
        frames.append(
            orphans.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count("v").alias("orphan_values"),
            ).select(F.lit(f"{child}.{col}").alias("reference"), "orphan_rows", "orphan_values")
        )
    return _union(frames)


def primary_key_violations(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Keys that would break the target's primary key, with the reason:
    'null', 'repeated' in the batch, or already 'in_target'."""
    k = F.col(key).cast("bigint").alias(key)
    both = batch.select(k, F.lit(1).alias("n"), F.lit(False).alias("held")).unionByName(
        target.select(k, F.lit(0).alias("n"), F.lit(True).alias("held")))
    # One aggregate of the keys of both sides: no join sorts or holds them again.
    keys = both.groupBy(key).agg(F.sum("n").alias("n"), F.max("held").alias("held")).filter("n > 0")
    known = F.col(key).isNotNull()
    reasons = F.array(
        F.when(~known, "null"), F.when(known & (F.col("n") >= 2), "repeated"), F.when(known & F.col("held"), "in_target"))
    return keys.select(key, F.explode(reasons).alias("reason")).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# Declared types


def _varchar_limit(declared: str) -> int | None:
    d = declared.upper().replace(" ", "")
    if d.startswith("VARCHAR("):
        return int(d[len("VARCHAR("):-1])
    return None


def _numeric_bounds(declared: str) -> tuple[int, int] | None:
    d = declared.upper().replace(" ", "")
    if d.startswith("NUMERIC("):
        p, s = d[len("NUMERIC("):-1].split(",")
        return int(p), int(s)
    return None


def type_violation(name: str, declared: str, dtype: str) -> Column | None:
    """Predicate telling that a non-null value breaks its declared type, or
    None when every value of that Spark type fits."""
    c = F.col(name)
    if (n := _varchar_limit(declared)) is not None:
        return F.char_length(c) > n
    if (ps := _numeric_bounds(declared)) is not None:
        precision, scale = ps
        limit = 10.0 ** (precision - scale)
        rounded = F.round(c.cast("double"), scale)
        return ~(F.abs(rounded) < F.lit(limit))
    if declared.upper() == "INTEGER" and dtype == "string":
        fits = c.rlike(r"^ *[+-]?[0-9]+ *\z") & F.trim(c).try_cast("int").isNotNull()
        return ~fits
    return None


def as_loaded(clean: DataFrame) -> DataFrame:
    """Clean rows as a load sees them: text spelling NULL becomes null."""
    types = dict(clean.dtypes)
    return clean.select(
        [rules.null_token_to_null(c).alias(c) if types[c] == "string" else F.col(c) for c in clean.columns]
    )


def broken_columns(clean: DataFrame, spec: specs.TableSpec) -> list[tuple[str, Column]]:
    """(column, predicate) pairs: the predicate holds when the column's
    non-null value breaks its declared type."""
    types = dict(clean.dtypes)
    out = []
    for name, declared in spec.declared:
        pred = type_violation(name, declared, types.get(name, "string"))
        if pred is not None:
            out.append((name, F.col(name).isNotNull() & F.coalesce(pred, F.lit(False))))
    return out


def conform_violations(clean: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """(key, column_name) for every value that breaks its declared type."""
    checks = [F.when(pred, F.lit(name)) for name, pred in broken_columns(clean, spec)]
    if not checks:
        return clean.sparkSession.createDataFrame([], f"{spec.key} int, column_name string")
    broken = as_loaded(clean).select(
        spec.key, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("column_name")
    )
    return broken.distinct()


def flag_violations(clean: DataFrame, spec: specs.TableSpec, target: DataFrame | None) -> DataFrame:
    """Batch rows with `_bad`: true when a load would refuse the row for a bad
    key (null, shared by unequal rows, already in the target) or a value
    breaking its declared type."""
    key = spec.key
    loaded = as_loaded(clean)
    bad_type = F.lit(False)
    for _, pred in broken_columns(clean, spec):
        bad_type = bad_type | pred
    counts = loaded.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
    flagged = loaded.join(counts, key, "left").withColumn(
        "_bad", bad_type | F.col(key).isNull() | (F.col("_versions") > 1)
    )
    if target is not None:
        existing = target.select(F.col(key).cast("bigint").alias("_k")).distinct().withColumn("_hit", F.lit(True))
        flagged = flagged.join(existing, F.col(key).cast("bigint") == F.col("_k"), "left").withColumn(
            "_bad", F.col("_bad") | F.coalesce(F.col("_hit"), F.lit(False))
        ).drop("_k", "_hit")
    return flagged.drop("_versions")


def violating_rows(clean: DataFrame, spec: specs.TableSpec, target: DataFrame | None) -> DataFrame:
    """Batch rows a load would refuse."""
    return flag_violations(clean, spec, target).filter("_bad").drop("_bad")


def violation_counts(clean: DataFrame, spec: specs.TableSpec, target: DataFrame | None) -> tuple[int, int]:
    """(batch rows, violating rows) from one aggregation."""
    row = flag_violations(clean, spec, target).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_bad").alias("bad")
    ).first()
    return int(row["rows"]), int(row["bad"])


def open_rentals(raw: DataFrame) -> DataFrame:
    """Rentals not yet returned: every rule holds but return_date is missing,
    and no clean row of the same rental exists.

    The open flag is computed next to the typed values and applied after a
    small aggregate on the four output columns, so each rule runs once.
    """
    spec = specs.RENTAL
    df = cleaning.prepare(raw, spec)
    typed = df.select(*cleaning.typed_projection(df, spec), F.col("return_date").alias("_raw_return"))
    ret = F.trim(F.col("_raw_return"))
    missing_return = F.col("_raw_return").isNull() | (ret == "") | (F.lower(ret) == "null")
    is_open = missing_return
    for c in spec.columns:
        if c.name == "return_date":
            continue
        check = cleaning.passes(c.rule, F.col(c.name))
        if check is not None:
            is_open = is_open & F.coalesce(check, F.lit(False))
    cols = ["rental_id", "rental_date", "inventory_id", "customer_id"]
    flagged = typed.select([F.when(is_open, F.col(c)).alias(c) for c in cols] + [is_open.alias("_open")])
    grouped = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("_n"))
    open_rows = grouped.filter(F.when(F.col("_n") > 0, F.col("_open"))).select(cols)
    returned = cleaning.distinct_passing(raw, spec, ["rental_id"])
    return cleaning.without_null_filters(open_rows, spec).join(returned, "rental_id", "left_anti")
