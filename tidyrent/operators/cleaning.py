"""Cleaning operators: header repair, column checks, coercions and dedup.

Each operator is a function from DataFrame to DataFrame that keeps the input's
column order. The coercions drop the rows whose value breaks the rule, which is
what the table recipes need; `typed_projection` and `validity` expose the same
logic as expressions for jobs that must count or keep the rejects.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyrent import specs
from tidyrent.functions import rules

log = logging.getLogger(__name__)


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space of any kind from both ends of every column name.

    Order, case and inner spaces are kept. Raises ValueError when two names
    become equal, since later steps could no longer tell them apart.
    """
    names = [n.strip() for n in df.columns]
    seen: dict[str, str] = {}
    for raw, clean in zip(df.columns, names):
        if clean in seen:
            raise ValueError(
                f"columns {seen[clean]!r} and {raw!r} both become {clean!r} once trimmed"
            )
        seen[clean] = raw
    if names == df.columns:
        return df
    return df.toDF(*names)


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Return df when every required name is present (case-sensitive).

    Otherwise log the missing names and return an empty table with the input's
    columns, so a caller that keeps going meets no rows instead of an error.
    """
    missing = missing_columns(df, required)
    if missing:
        log.error("missing required columns: %s", ", ".join(missing))
        return df.limit(0)
    return df


def _replace(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Replace one column in place, keeping the column order."""
    return df.select([value.alias(c) if c == name else F.col(f"`{c}`") for c in df.columns])


def trim_values(df: DataFrame, column: str) -> DataFrame:
    """Strip ordinary spaces from both ends of one column, as text."""
    return _replace(df, column, rules.space_trim(F.col(column).cast("string")))


def coerce_int(df: DataFrame, column: str) -> DataFrame:
    """Lenient 32-bit integer cast of one column; rows that fail are dropped."""
    return _replace(df, column, rules.int_value(F.col(column).cast("string"))).filter(
        F.col(column).isNotNull()
    )


def coerce_double(df: DataFrame, column: str) -> DataFrame:
    """Double cast of one column; rows that are not numbers are dropped."""
    return _replace(df, column, rules.double_value(F.col(column).cast("string"))).filter(
        F.col(column).isNotNull()
    )


def parse_timestamp(df: DataFrame, column: str, pattern: str = rules.TIME_PATTERN) -> DataFrame:
    """Parse one column by a pattern, in UTC; failures are dropped."""
    text = F.col(column).cast("string")
    written = text if pattern == rules.TIME_PATTERN else rules.standard_time(text, pattern)
    return _replace(df, column, rules.timestamp_value(written)).filter(F.col(column).isNotNull())


def with_standard_times(df: DataFrame, spec: specs.TableSpec, pattern: str) -> DataFrame:
    """A raw sheet whose times are written in a pattern, as the recipe expects
    them. A time that does not match becomes null, so its row is rejected."""
    if pattern == rules.TIME_PATTERN:
        return df
    df = trim_headers(df)
    times = {c.name for c in spec.columns if c.rule == specs.TIMESTAMP}
    return df.select([rules.standard_time(F.col(c), pattern).alias(c) if c in times else F.col(f"`{c}`") for c in df.columns])


def keep_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value is >= 0. NULL goes; NaN sorts above every number and stays."""
    return df.filter(F.col(column) >= 0)


def fill_nulls(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill real nulls in the named columns; unknown names are skipped."""
    present = {k: v for k, v in values.items() if k in df.columns}
    unknown = sorted(set(values) - set(present))
    if unknown:
        log.warning("fill_nulls: no such columns: %s", ", ".join(unknown))
    if not present:
        return df
    return df.fillna(present)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (null equals null).

    Each task drops its own repeats first; what is left is shuffled once.
    """
    return df.dropDuplicates()


# ---------------------------------------------------------------------------
# Spec-driven rules


def typed_value(rule: str, raw: Column) -> Column:
    """The typed value a rule gives a raw text column (NULL when it fails)."""
    if rule in (specs.INT, specs.INT_NON_NEGATIVE):
        return rules.int_value(raw)
    if rule in (specs.DOUBLE, specs.DOUBLE_NON_NEGATIVE):
        return rules.double_value(raw)
    if rule == specs.TIMESTAMP:
        return rules.timestamp_value(raw)
    if rule == specs.TRIM:
        return rules.space_trim(raw)
    return raw


def passes(rule: str, value: Column) -> Column | None:
    """Predicate over a typed value telling whether the rule held, or None
    when the rule never rejects."""
    if rule in (specs.INT_NON_NEGATIVE, specs.DOUBLE_NON_NEGATIVE):
        return value >= 0
    if rule in specs.CHECKED_RULES:
        return value.isNotNull()
    return None


def prepare(df: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Header repair and the required-column check that precede the rules."""
    df = trim_headers(df)
    if spec.require_all:
        missing = missing_columns(df, spec.names)
        if missing:
            raise ValueError(f"{spec.name}: missing required columns: {', '.join(missing)}")
    return df


def typed_projection(df: DataFrame, spec: specs.TableSpec) -> list[Column]:
    """One expression per input column: its typed value, or the column as is.

    The spec's null fills are applied first, as a coalesce inside the same
    expression, so raw cells stay available next to the typed values.
    """
    known = {c.name: c for c in spec.columns}
    out = []
    for name in df.columns:
        src = F.col(f"`{name}`")
        if name in spec.fill_nulls:
            src = F.coalesce(src, F.lit(spec.fill_nulls[name]))
        col = known.get(name)
        out.append(typed_value(col.rule, src).alias(name) if col else src.alias(name))
    return out


def validity(spec: specs.TableSpec, present: list[str]) -> Column:
    """Conjunction of every rule check over the typed columns."""
    checks = []
    for c in spec.columns:
        if c.name in present:
            p = passes(c.rule, F.col(c.name))
            if p is not None:
                checks.append(p)
    cond = F.lit(True)
    for p in checks:
        cond = cond & p
    return F.coalesce(cond, F.lit(False))


def apply_rules(df: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Typed rows that pass every rule, repeats still present."""
    df = prepare(df, spec)
    typed = df.select(typed_projection(df, spec))
    return typed.filter(validity(spec, df.columns))


def _stand_in(rule: str | None) -> Column | None:
    """A literal that makes a checked column non-nullable. Never used: a
    checked value is non-null on every row that passes the rules."""
    if rule in (specs.INT, specs.INT_NON_NEGATIVE):
        return F.lit(0)
    if rule in (specs.DOUBLE, specs.DOUBLE_NON_NEGATIVE):
        return F.lit(0.0)
    if rule == specs.TIMESTAMP:
        return F.timestamp_seconds(F.lit(0))
    return None


def without_null_filters(df: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Rows that passed the rules, their checked columns declared as never null.

    A join then infers no `isnotnull` filter on them, which would run the rules
    twice and keep Spark from reusing a result that is also read elsewhere.
    """
    rules_by_name = {c.name: c.rule for c in spec.columns}
    stand_ins = {c: _stand_in(rules_by_name.get(c)) for c in df.columns}
    return df.select([F.col(c) if s is None else F.coalesce(c, s).alias(c) for c, s in stand_ins.items()])


def row_groups(df: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """The distinct typed rows of a sheet with _n, how often each occurs, and
    _ok, whether it passes every rule. Rejected rows are blanked first, so they
    collapse into one group per task instead of travelling the shuffle.

    Long texts are told apart by two hashes, so they are shuffled only if the
    result's user reads them.
    """
    df = prepare(df, spec)
    typed = df.select(typed_projection(df, spec))
    ok = validity(spec, df.columns)
    flagged = typed.select([F.when(ok, F.col(f"`{c}`")).alias(c) for c in typed.columns] + [ok.alias("_ok")])
    texts = [c for c in typed.columns if c in spec.long_texts]
    keys = [F.col(f"`{c}`") for c in flagged.columns if c not in texts]
    # Hashes skip nulls, so where a text is missing is a key too.
    hashes = [h.alias(f"_{i}_{c}") for c in texts for i, h in enumerate(
        (F.xxhash64(c), F.xxhash64(F.lit(1), c), F.col(c).isNull()))]
    groups = flagged.groupBy(*keys, *hashes).agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in texts])
    return groups.select(*[F.col(f"`{c}`") for c in typed.columns], "_n", "_ok")


def clean_table(df: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """The full recipe: repair headers, check columns, fill, type, filter, dedup.

    Plans as one scan, one projection that evaluates every rule exactly once,
    and one hash aggregate for the dedup with partial aggregation before the
    shuffle. The validity flag is computed from the typed columns and applied
    after the aggregate: a filter placed before it would be pushed below the
    projection and evaluate every rule a second time.

    Checked columns come out non-nullable, so joins on them infer no
    `isnotnull` filters, which the optimizer would otherwise push down to the
    raw scan and run the rules there again.
    """
    kept = row_groups(df, spec).filter(F.when(F.col("_n") > 0, F.col("_ok"))).drop("_n", "_ok")
    rules_by_name = {c.name: c.rule for c in spec.columns}
    out = []
    for name in kept.columns:
        value, stand_in = F.col(f"`{name}`"), _stand_in(rules_by_name.get(name))
        out.append(F.coalesce(value, stand_in).alias(name) if stand_in is not None else value)
    return kept.select(out)


def recover_dates(df: DataFrame, spec: specs.TableSpec, column: str,
                  patterns: Sequence[str] = ("yyyy-MM-dd", "dd/MM/yyyy")) -> DataFrame:
    """Clean rows that the recipe drops only because a timestamp column holds a
    day written in another pattern.

    A pattern consists of yyyy, MM, dd and separators; the value must match it
    exactly once ordinary spaces are removed, and means the start of that day
    in UTC. Adds date_pattern, the pattern that matched. The day is rewritten
    the way the recipe expects it, so all its other rules apply unchanged.
    """
    df = prepare(df, spec)
    day, matched = F.lit(None).cast("string"), F.lit(None).cast("string")
    for pattern in reversed(patterns):
        written = rules.standard_time(column, pattern)
        day, matched = F.coalesce(written, day), F.when(written.isNotNull(), F.lit(pattern)).otherwise(matched)
    rewritten = df.select(*[day.alias(c) if c == column else F.col(c) for c in df.columns], matched.alias("date_pattern"))
    return clean_table(rewritten, spec)


def distinct_passing(df: DataFrame, spec: specs.TableSpec, columns: list[str], **derived: Column) -> DataFrame:
    """Distinct typed tuples of `columns`, and of values derived from typed
    columns, among the rows that pass every rule.

    For questions with set semantics (distinct values, existence, distinct
    result rows) this gives the same answer as the clean table, but the
    shuffle carries only `columns` (after partial aggregation) instead of
    whole rows, and the scan reads only the checked columns and `columns`.
    Built like the recipe, so every rule is evaluated once.
    """
    df = prepare(df, spec)
    typed = df.select(typed_projection(df, spec))
    ok = validity(spec, df.columns)
    wanted = {c: F.col(c) for c in columns} | derived
    flagged = typed.select([F.when(ok, value).alias(name) for name, value in wanted.items()] + [ok.alias("_ok")])
    grouped = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("_n"))
    kept = grouped.filter(F.when(F.col("_n") > 0, F.col("_ok")))
    rules_by_name = {c.name: c.rule for c in spec.columns}
    out = []
    for name in wanted:
        stand_in = _stand_in(rules_by_name.get(name))
        out.append(F.coalesce(F.col(name), stand_in).alias(name) if stand_in is not None else F.col(name))
    return kept.select(out)


def latest_passing(df: DataFrame, spec: specs.TableSpec, key: str, time: str) -> DataFrame:
    """The latest value of a time column per key, among the rows that pass every
    rule. Repeats don't matter to it, so no task holds more than its keys."""
    df = prepare(df, spec)
    typed = df.select(typed_projection(df, spec))
    ok = validity(spec, df.columns)
    flagged = typed.select([F.when(ok, F.col(c)).alias(c) for c in (key, time)])
    latest = flagged.groupBy(key).agg(F.max(time).alias(time)).filter(F.col(time).isNotNull())
    return without_null_filters(latest, spec)
