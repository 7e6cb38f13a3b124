"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over the raw tables registered as
views under their own names (`rental_sheet`, `loaded_rental`, ...). The tests
run them in DuckDB and compare with the Spark jobs. DuckDB's own casts differ
from the rules (it rounds '1.9' to 2, accepts '1e3' and '0x1F' as integers,
parses unpadded dates), so the SQL spells every rule out with the same shape
guards the Spark expressions use.
"""

from __future__ import annotations

from tidyrent import specs


# White space of any kind, Unicode included, in RE2 syntax.
_SPACE = r"[\s\x0b\p{Z}\x{1c}-\x{1f}\x{85}]"


def _int(c: str) -> str:
    s = rf"regexp_replace({c}, '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g')"
    return (
        rf"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)') "
        rf"THEN TRY_CAST(regexp_extract({s}, '^([+-]?)', 1) || '0' || "
        rf"regexp_extract({s}, '^[+-]?([0-9]*)', 1) AS INTEGER) END"
    )


def _double(c: str) -> str:
    s = rf"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return (
        rf"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') "
        rf"THEN TRY_CAST(regexp_replace({s}, '[dDfF]$', '') AS DOUBLE) "
        rf"WHEN regexp_full_match(lower({s}), '[+-]?(nan|inf|infinity)') THEN "
        rf"CASE WHEN lower({s}) LIKE '%nan%' THEN 'nan'::DOUBLE "
        rf"WHEN {s} LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END"
    )


def _timestamp(c: str) -> str:
    s = f"trim({c}, ' ')"
    return (
        rf"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        rf"THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END"
    )


def _typed(rule: str, c: str) -> str:
    if rule in (specs.INT, specs.INT_NON_NEGATIVE):
        return _int(c)
    if rule in (specs.DOUBLE, specs.DOUBLE_NON_NEGATIVE):
        return _double(c)
    if rule == specs.TIMESTAMP:
        return _timestamp(c)
    if rule == specs.TRIM:
        return f"trim({c}, ' ')"
    return c


def _check(rule: str, c: str) -> str | None:
    if rule in (specs.INT_NON_NEGATIVE, specs.DOUBLE_NON_NEGATIVE):
        return f"{c} >= 0"
    if rule in specs.CHECKED_RULES:
        return f"{c} IS NOT NULL"
    return None


def _passing(spec: specs.TableSpec) -> str:
    """Typed rows of a sheet that pass every rule, repeats kept."""
    cols = []
    for c in spec.columns:
        raw = f'"{c.name}"'
        if c.name in spec.fill_nulls:
            raw = f"coalesce({raw}, '{spec.fill_nulls[c.name]}')"
        cols.append(f'{_typed(c.rule, raw)} AS "{c.name}"')
    checks = [x for c in spec.columns if (x := _check(c.rule, f'"{c.name}"'))]
    return (
        f"SELECT * FROM (SELECT {', '.join(cols)} FROM {spec.sheet}) "
        f"WHERE {' AND '.join(checks)}"
    )


def _clean(spec: specs.TableSpec) -> str:
    return f"SELECT DISTINCT * FROM ({_passing(spec)})"


CLEAN_STORE = _clean(specs.STORE)
CLEAN_CUSTOMER = _clean(specs.CUSTOMER)
CLEAN_FILM = _clean(specs.FILM)
CLEAN_INVENTORY = _clean(specs.INVENTORY)
CLEAN_RENTAL = _clean(specs.RENTAL)

_CTE = {
    "store": f"store AS ({CLEAN_STORE})",
    "customer": f"customer AS ({CLEAN_CUSTOMER})",
    "film": f"film AS ({CLEAN_FILM})",
    "inventory": f"inventory AS ({CLEAN_INVENTORY})",
    "rental": f"rental AS ({CLEAN_RENTAL})",
}


def _with(*tables: str) -> str:
    return "WITH " + ", ".join(_CTE[t] for t in tables) + " "


# Single operators ----------------------------------------------------------

COERCE_INT = (
    f"SELECT rental_id, rental_date, {_int('inventory_id')} AS inventory_id, customer_id, "
    f"return_date, staff_id, last_update FROM rental_sheet WHERE {_int('inventory_id')} IS NOT NULL"
)

COERCE_DOUBLE = (
    "SELECT * FROM (SELECT film_id, title, description, language_id, original_language_id, "
    f"rental_duration, rental_rate, {_double('replacement_cost')} AS replacement_cost, length, rating, "
    "release_year, num_voted_users, special_features, last_update FROM film_sheet) "
    "WHERE replacement_cost IS NOT NULL"
)

KEEP_NON_NEGATIVE = (
    "SELECT * FROM (SELECT film_id, title, description, language_id, original_language_id, "
    f"rental_duration, {_double('rental_rate')} AS rental_rate, replacement_cost, length, rating, "
    "release_year, num_voted_users, special_features, last_update FROM film_sheet) "
    "WHERE rental_rate >= 0"
)

PARSE_TIMESTAMP = (
    "SELECT * FROM (SELECT rental_id, rental_date, inventory_id, customer_id, "
    f"{_timestamp('return_date')} AS return_date, staff_id, last_update FROM rental_sheet) "
    "WHERE return_date IS NOT NULL"
)

TRIM_VALUES = (
    "SELECT customer_id, store_id, trim(first_name, ' ') AS first_name, last_name, email, address_id, "
    "active, create_date, last_update, customer_id_old, segment FROM customer_sheet"
)

FILL_NULLS = (
    "SELECT inventory_id, film_id, coalesce(store_id, '0') AS store_id, last_update FROM inventory_sheet"
)

DROP_DUPLICATE_ROWS = "SELECT DISTINCT * FROM rental_sheet"

# Questions -----------------------------------------------------------------

TOP_SPECIAL_FEATURES = _with("film") + (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, special_features ASC NULLS FIRST) AS INTEGER) AS rank, "
    "special_features FROM (SELECT special_features, count(*) AS n FROM film GROUP BY special_features) "
    "ORDER BY rank LIMIT 5"
)

TOP_PRICED_FILMS = _with("film") + (
    "SELECT CAST(row_number() OVER (ORDER BY rental_rate DESC, title ASC NULLS FIRST, "
    "special_features ASC NULLS FIRST) AS INTEGER) AS rank, title, rental_rate, special_features "
    "FROM film ORDER BY rank LIMIT 10"
)

AVG_RATE_BY_YEAR = _with("film") + (
    "SELECT release_year, avg(rental_rate) AS avg_rental_rate FROM film GROUP BY release_year "
    "ORDER BY release_year"
)

AVG_DURATION_BY_FEATURE = _with("film") + (
    "SELECT special_features, avg(rental_duration) AS avg_rental_duration FROM film "
    "GROUP BY special_features ORDER BY avg_rental_duration DESC, special_features ASC NULLS FIRST"
)

TOP_CUSTOMERS = _with("rental", "inventory", "customer") + (
    "SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id, first_name ASC NULLS FIRST, "
    "last_name ASC NULLS FIRST) AS INTEGER) AS rank, customer_id, first_name, last_name, total FROM ("
    "SELECT c.customer_id, c.first_name, c.last_name, count(*) AS total FROM rental r "
    "JOIN inventory i ON r.inventory_id = i.inventory_id JOIN customer c ON r.customer_id = c.customer_id "
    "GROUP BY c.customer_id, c.first_name, c.last_name) ORDER BY rank LIMIT 5"
)

RENTALS_BY_STORE = _with("rental", "inventory", "store") + (
    "SELECT s.store_id, count(*) AS total FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id "
    "JOIN store s ON i.store_id = s.store_id GROUP BY s.store_id"
)

SPECIAL_FEATURE_COUNTS = _with("film") + (
    "SELECT feature, count(*) AS films FROM (SELECT DISTINCT f.rowid_ AS rid, trim(p.feature, ' ') AS feature "
    "FROM (SELECT row_number() OVER () AS rowid_, special_features FROM film) f, "
    "unnest(string_split(f.special_features, ',')) AS p(feature)) WHERE feature <> '' GROUP BY feature"
)

FILMS_BY_RATING = _with("film") + (
    "SELECT upper(trim(rating, ' ')) AS rating, count(*) AS films FROM film GROUP BY 1"
)

TOP_FILMS_BY_RENTALS = _with("rental", "inventory") + (
    "SELECT CAST(row_number() OVER (ORDER BY rentals DESC, film_id) AS INTEGER) AS rank, film_id, rentals "
    "FROM (SELECT i.film_id, count(*) AS rentals FROM rental r JOIN inventory i "
    "ON r.inventory_id = i.inventory_id GROUP BY i.film_id) ORDER BY rank LIMIT 10"
)

TOP_FILMS_PER_STORE = _with("rental", "inventory") + (
    "SELECT store_id, rank, film_id, rentals FROM (SELECT store_id, film_id, rentals, "
    "CAST(row_number() OVER (PARTITION BY store_id ORDER BY rentals DESC, film_id) AS INTEGER) AS rank FROM "
    "(SELECT i.store_id, i.film_id, count(*) AS rentals FROM rental r JOIN inventory i "
    "ON r.inventory_id = i.inventory_id GROUP BY i.store_id, i.film_id)) WHERE rank <= 3"
)

RENTALS_BY_STAFF = _with("rental") + (
    f"SELECT {_int('staff_id')} AS staff_id, count(*) AS rentals FROM rental GROUP BY 1"
)

MONTHLY_ACTIVE_CUSTOMERS = _with("rental") + (
    "SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month, count(DISTINCT customer_id) "
    "AS active_customers FROM rental GROUP BY 1"
)

RENTAL_COHORTS = _with("rental") + (
    "SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset, "
    "count(DISTINCT r.customer_id) AS customers FROM (SELECT customer_id, "
    "CAST(date_trunc('month', rental_date) AS DATE) AS month FROM rental) r JOIN (SELECT customer_id, "
    "CAST(date_trunc('month', min(rental_date)) AS DATE) AS cohort_month FROM rental GROUP BY customer_id) c "
    "ON r.customer_id = c.customer_id GROUP BY 1, 2"
)

MONTHLY_RENTALS_BY_STORE = _with("rental", "inventory") + (
    "SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, count(*) AS rentals "
    "FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1, 2"
)

RENTAL_HOLD_TIME_BY_STORE = _with("rental", "inventory") + (
    "SELECT i.store_id, count(*) AS rentals, avg(h) AS avg_hours, max(h) AS max_hours FROM "
    "(SELECT inventory_id, epoch(return_date - rental_date) / 3600.0 AS h FROM rental "
    "WHERE return_date >= rental_date) r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1"
)

OVERDUE_RENTALS = _with("rental", "inventory", "film") + (
    "SELECT DISTINCT r.rental_id, r.customer_id, f.film_id, "
    "epoch(r.return_date - r.rental_date) / 86400.0 - f.rental_duration AS days_late "
    "FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id "
    "WHERE epoch(r.return_date - r.rental_date) > f.rental_duration * 86400.0"
)

RENTAL_DATE_ANOMALIES = _with("rental") + (
    "SELECT DISTINCT rental_id, rental_date, return_date FROM rental WHERE return_date < rental_date"
)

FILMS_NEVER_RENTED = _with("film", "inventory", "rental") + (
    "SELECT DISTINCT film_id FROM film WHERE film_id NOT IN (SELECT i.film_id FROM inventory i "
    "WHERE i.inventory_id IN (SELECT inventory_id FROM rental))"
)

CUSTOMERS_WITHOUT_RENTALS = _with("customer", "rental") + (
    "SELECT DISTINCT customer_id FROM customer WHERE customer_id NOT IN (SELECT customer_id FROM rental)"
)

CUSTOMER_RENTAL_SUMMARY = _with("rental") + (
    "SELECT customer_id, count(*) AS rentals, min(rental_date) AS first_rental, max(rental_date) AS last_rental, "
    "sum(epoch(return_date - rental_date) / 3600.0) AS hours_held FROM rental GROUP BY customer_id"
)

CUSTOMER_RENTAL_GAPS = _with("rental") + (
    "SELECT customer_id, count(g) AS gaps, avg(g) AS mean_gap_days, max(g) AS max_gap_days FROM "
    "(SELECT customer_id, epoch(rental_date - lag(rental_date) OVER (PARTITION BY customer_id "
    "ORDER BY rental_date, rental_id, return_date)) / 86400.0 AS g FROM rental) "
    "GROUP BY customer_id HAVING count(g) >= 1"
)

CROSS_STORE_RENTALS = _with("rental", "inventory", "customer") + (
    "SELECT c.store_id AS home_store_id, i.store_id AS copy_store_id, count(*) AS rentals FROM rental r "
    "JOIN inventory i ON r.inventory_id = i.inventory_id JOIN customer c ON r.customer_id = c.customer_id "
    "WHERE c.store_id <> i.store_id GROUP BY 1, 2"
)

RENTALS_BY_SEGMENT = _with("rental", "customer") + (
    f"SELECT lower(regexp_replace(c.segment, '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS segment, count(*) AS rentals, "
    "count(DISTINCT c.customer_id) AS customers FROM rental r JOIN customer c "
    "ON r.customer_id = c.customer_id GROUP BY 1"
)

COPIES_PER_FILM_STORE = _with("inventory") + (
    "SELECT film_id, store_id, count(DISTINCT inventory_id) AS copies FROM inventory GROUP BY 1, 2"
)

INVENTORY_VALUE_BY_STORE = _with("inventory", "film") + (
    "SELECT i.store_id, count(*) AS copies, sum(f.replacement_cost) AS replacement_value FROM inventory i "
    "JOIN film f ON i.film_id = f.film_id GROUP BY 1"
)

CUSTOMERS_BY_STORE = _with("customer") + (
    "SELECT store_id, count(DISTINCT customer_id) AS customers, count(DISTINCT CASE WHEN "
    f"{_int('active')} = 1 THEN customer_id END) AS active_customers FROM customer GROUP BY store_id"
)

LEGACY_ID_CROSSWALK = _with("customer") + (
    "SELECT customer_id_old, customer_id, count(*) OVER (PARTITION BY customer_id_old) >= 2 AS shared "
    "FROM (SELECT DISTINCT customer_id_old, customer_id FROM customer WHERE customer_id_old IS NOT NULL "
    "AND customer_id_old <> '' AND lower(customer_id_old) <> 'null')"
)

RATE_YEAR_REGRESSION = _with("film") + (
    "SELECT count(*) AS rows, regr_slope(rental_rate, release_year) AS slope, "
    "regr_intercept(rental_rate, release_year) AS intercept, corr(rental_rate, release_year) AS pearson_r "
    "FROM film WHERE isfinite(rental_rate)"
)

# Data quality ----------------------------------------------------------------


def _null_token(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '(?i){_SPACE}*null{_SPACE}*') THEN NULL ELSE {c} END"


TRIM_HEADERS = "SELECT * FROM rental_sheet"

REQUIRE_COLUMNS = "SELECT * FROM film_sheet"

NULL_TOKEN_TO_NULL = "SELECT " + ", ".join(
    f'{_null_token(c.name)} AS "{c.name}"' for c in specs.CUSTOMER.columns
) + " FROM customer_sheet"


def _audit(spec: specs.TableSpec) -> str:
    return (
        f"SELECT '{spec.name}' AS table_name, r.n AS raw_rows, r.n - p.n AS rejected_rows, "
        f"p.n - c.n AS duplicate_rows, c.n AS clean_rows FROM (SELECT count(*) AS n FROM {spec.sheet}) r, "
        f"(SELECT count(*) AS n FROM ({_passing(spec)})) p, (SELECT count(*) AS n FROM ({_clean(spec)})) c"
    )


ROW_COUNT_AUDIT = " UNION ALL ".join(_audit(t) for t in specs.TABLES)


def _profile(spec: specs.TableSpec) -> str:
    parts = []
    for c in spec.columns:
        col = f'"{c.name}"'
        check = _check(c.rule, _typed(c.rule, col))
        failed = f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT coalesce({check}, false))" if check else "0"
        parts.append(
            f"SELECT '{spec.name}' AS table_name, '{c.name}' AS column_name, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS null_cells, "
            f"count(*) FILTER (WHERE {col} IS NOT NULL AND trim({col}, ' ') = '') AS blank_cells, "
            f"{failed} AS failed_cells FROM {spec.sheet}"
        )
    return " UNION ALL ".join(parts)


COLUMN_QUALITY_PROFILE = " UNION ALL ".join(_profile(t) for t in specs.TABLES)


def _first_failure(spec: specs.TableSpec) -> str:
    cases = []
    for c in spec.columns:
        check = _check(c.rule, _typed(c.rule, f'"{c.name}"'))
        if check:
            cases.append(f"WHEN NOT coalesce({check}, false) THEN '{c.name}'")
    return "CASE " + " ".join(cases) + " END"


REJECTED_ROWS_QUARANTINE = (
    f"SELECT * FROM (SELECT *, {_first_failure(specs.RENTAL)} AS failed_column FROM rental_sheet) "
    "WHERE failed_column IS NOT NULL"
)

CONFLICTING_KEY_REPORT = _with("store", "customer", "film", "inventory", "rental") + " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, CAST({t.key} AS BIGINT) AS key_value, count(*) AS versions "
    f"FROM {t.name} GROUP BY {t.key} HAVING count(*) >= 2"
    for t in specs.TABLES
)

ORPHAN_REFERENCES = _with("store", "customer", "film", "inventory", "rental") + " UNION ALL ".join(
    f"SELECT '{child}.{col}' AS reference, count(*) AS orphan_rows, count(DISTINCT {col}) AS orphan_values "
    f"FROM {child} WHERE {col} NOT IN (SELECT {key} FROM {parent})"
    for child, col, parent, key in (
        ("rental", "inventory_id", "inventory", "inventory_id"),
        ("rental", "customer_id", "customer", "customer_id"),
        ("inventory", "film_id", "film", "film_id"),
        ("inventory", "store_id", "store", "store_id"),
        ("customer", "store_id", "store", "store_id"),
    )
)

PRIMARY_KEY_CHECK = _with("rental") + (
    "SELECT CAST(rental_id AS BIGINT) AS rental_id, 'repeated' AS reason FROM rental GROUP BY rental_id "
    "HAVING count(*) >= 2 UNION ALL SELECT DISTINCT CAST(rental_id AS BIGINT), 'in_target' FROM rental "
    "WHERE rental_id IN (SELECT rental_id FROM loaded_rental)"
)


def _money_breaks(c: str) -> str:
    return (
        f"({c} IS NOT NULL AND (NOT isfinite({c}) OR coalesce(abs(round(TRY_CAST(CAST({c} AS VARCHAR) "
        f"AS DECIMAL(38,10)), 2)) >= 1000, false)))"
    )


CONFORM_TO_SCHEMA = _with("film") + (
    "SELECT DISTINCT film_id, column_name FROM (SELECT film_id, " + _null_token("title") + " AS title, "
    + _null_token("rating") + " AS rating, " + _null_token("original_language_id") + " AS oli, "
    "rental_rate, replacement_cost FROM film) f, LATERAL (SELECT unnest(["
    "CASE WHEN length(title) > 100 THEN 'title' END, "
    "CASE WHEN length(rating) > 20 THEN 'rating' END, "
    f"CASE WHEN {_money_breaks('rental_rate')} THEN 'rental_rate' END, "
    f"CASE WHEN {_money_breaks('replacement_cost')} THEN 'replacement_cost' END, "
    "CASE WHEN oli IS NOT NULL AND NOT (regexp_full_match(oli, ' *[+-]?[0-9]+ *') "
    "AND TRY_CAST(trim(oli, ' ') AS INTEGER) IS NOT NULL) THEN 'original_language_id' END"
    "]) AS column_name) x WHERE column_name IS NOT NULL"
)

OPEN_RENTALS = _with("rental") + (
    f"SELECT DISTINCT {_int('rental_id')} AS rental_id, {_timestamp('rental_date')} AS rental_date, "
    f"{_int('inventory_id')} AS inventory_id, {_int('customer_id')} AS customer_id FROM rental_sheet "
    f"WHERE {_int('rental_id')} IS NOT NULL AND {_timestamp('rental_date')} IS NOT NULL "
    f"AND {_int('inventory_id')} IS NOT NULL AND {_int('customer_id')} IS NOT NULL "
    f"AND {_timestamp('last_update')} IS NOT NULL "
    "AND (return_date IS NULL OR trim(return_date, ' ') = '' OR lower(trim(return_date, ' ')) = 'null') "
    f"AND {_int('rental_id')} NOT IN (SELECT rental_id FROM rental)"
)

EMAIL_DUPLICATES = _with("customer") + (
    f"SELECT email, list_sort(list(DISTINCT customer_id)) AS customer_ids FROM (SELECT "
    f"lower(regexp_replace(email, '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS email, customer_id FROM customer "
    "WHERE email IS NOT NULL) GROUP BY email HAVING count(DISTINCT customer_id) >= 2"
)

# Loads, copies and streams ----------------------------------------------------


def _type_breaks(spec: specs.TableSpec) -> str:
    """SQL predicate over a clean row: some value breaks its declared type."""
    parts = []
    for c in spec.columns:
        col = f'"{c.name}"'
        d = c.declared.upper().replace(" ", "")
        loaded = _null_token(col) if c.rule in (specs.TRIM, specs.KEEP) else col
        if d.startswith("VARCHAR("):
            parts.append(f"coalesce(length({loaded}) > {int(d[8:-1])}, false)")
        elif d.startswith("NUMERIC"):
            parts.append(_money_breaks(col))
        elif d == "INTEGER" and c.rule == specs.KEEP:
            parts.append(
                f"({loaded} IS NOT NULL AND NOT (regexp_full_match({loaded}, ' *[+-]?[0-9]+ *') "
                f"AND TRY_CAST(trim({loaded}, ' ') AS INTEGER) IS NOT NULL))"
            )
    return " OR ".join(parts) if parts else "false"


def _load_outcome(spec: specs.TableSpec) -> str:
    """(table_name, clean_rows, violations) for one clean table against its
    target: loaded_rental for rental, empty otherwise."""
    in_target = f" OR {spec.key} IN (SELECT rental_id FROM loaded_rental)" if spec.name == "rental" else ""
    return (
        f"SELECT '{spec.name}' AS table_name, count(*) AS clean_rows, count(*) FILTER (WHERE {spec.key} IN "
        f"(SELECT {spec.key} FROM {spec.name} GROUP BY {spec.key} HAVING count(*) > 1){in_target} OR "
        f"{_type_breaks(spec)}) AS violations FROM {spec.name}"
    )


_OUTCOMES = "outcomes AS (" + " UNION ALL ".join(_load_outcome(t) for t in specs.TABLES) + ")"
_RAW_ROWS = "raw AS (" + " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, count(*) AS raw_rows FROM {t.sheet}" for t in specs.TABLES
) + ")"
_ALL = _with("store", "customer", "film", "inventory", "rental")

ISOLATED_TABLE_LOAD = _ALL.rstrip() + ", " + _OUTCOMES + (
    " SELECT table_name, CASE WHEN violations > 0 THEN 'refused' ELSE 'loaded' END AS status, "
    "CASE WHEN violations > 0 THEN 0 ELSE clean_rows END AS rows_written, violations FROM outcomes"
)

RENTAL_ETL_RUN = _ALL.rstrip() + ", " + _OUTCOMES + ", " + _RAW_ROWS + (
    " SELECT o.table_name, r.raw_rows, o.clean_rows, CASE WHEN violations > 0 THEN 'refused' ELSE 'loaded' END "
    "AS load_status, CASE WHEN violations > 0 THEN 0 ELSE o.clean_rows END AS rows_written, "
    "CASE WHEN violations > 0 THEN 0 ELSE o.clean_rows END + CASE WHEN o.table_name = 'rental' "
    "THEN (SELECT count(*) FROM loaded_rental) ELSE 0 END AS target_rows FROM outcomes o "
    "JOIN raw r ON o.table_name = r.table_name"
)

RERUN_AFTER_STOP = _ALL.rstrip() + ", " + _OUTCOMES + (
    " SELECT table_name, clean_rows AS parquet_rows, CASE WHEN violations > 0 THEN 0 ELSE clean_rows END + "
    "CASE WHEN table_name = 'rental' THEN (SELECT count(*) FROM loaded_rental) ELSE 0 END AS target_rows, "
    "CASE WHEN clean_rows > 0 THEN 'refused' ELSE 'loaded' END AS second_status FROM outcomes"
)

PUBLISH_CLEAN_PARQUET = _ALL + " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, count(*) AS rows_in_folder FROM {t.name}" for t in specs.TABLES
)

CREATE_DECLARED_TABLES = (
    "SELECT * FROM (VALUES ('store', false, 0), ('customer', false, 0), ('film', false, 0), "
    "('inventory', false, 0)) t(table_name, existed, rows_after) UNION ALL "
    "SELECT 'rental', true, count(*) FROM loaded_rental"
)

_BATCH = (
    "batch AS (SELECT CAST(rental_id AS BIGINT) AS rental_id, " + _int("staff_id") + " AS staff_id, "
    "CAST(inventory_id AS BIGINT) AS inventory_id, CAST(customer_id AS BIGINT) AS customer_id, rental_date, "
    "return_date, last_update FROM rental)"
)
_TARGET = (
    "target AS (SELECT rental_id, staff_id, inventory_id, customer_id, rental_date, return_date, "
    "last_update FROM loaded_rental)"
)
_SINGLE = "single AS (SELECT * FROM batch WHERE rental_id IN (SELECT rental_id FROM batch GROUP BY rental_id " \
          "HAVING count(*) = 1))"

JDBC_APPEND = _with("rental").rstrip() + ", " + _BATCH + ", " + _TARGET + (
    " SELECT * FROM target UNION ALL SELECT * FROM batch WHERE (SELECT count(*) FROM batch) > 0 AND "
    "NOT EXISTS (SELECT 1 FROM batch GROUP BY rental_id HAVING count(*) > 1) AND "
    "NOT EXISTS (SELECT 1 FROM batch WHERE rental_id IS NULL OR rental_id IN (SELECT rental_id FROM target))"
)

IDEMPOTENT_RENTAL_LOAD = _with("rental").rstrip() + ", " + _BATCH + ", " + _TARGET + ", " + _SINGLE + (
    " SELECT * FROM target UNION ALL SELECT * FROM single WHERE rental_id NOT IN (SELECT rental_id FROM target)"
)

RENTAL_UPSERT = _with("rental").rstrip() + ", " + _BATCH + ", " + _TARGET + ", " + _SINGLE + (
    ", changes AS (SELECT s.* FROM single s LEFT JOIN target t ON s.rental_id = t.rental_id "
    "WHERE t.rental_id IS NULL OR s.last_update > t.last_update) "
    "SELECT * FROM target WHERE rental_id NOT IN (SELECT rental_id FROM changes) UNION ALL SELECT * FROM changes"
)

PARQUET_OVERWRITE = CLEAN_FILM
RENTAL_STREAM_CLEAN = CLEAN_RENTAL
RENTAL_STREAM_STORE_COUNTS = RENTALS_BY_STORE
RENTAL_STREAM_TOP_CUSTOMERS = TOP_CUSTOMERS
RENTAL_STREAM_DAILY_COUNTS = _with("rental", "inventory") + (
    "SELECT i.store_id, CAST(r.rental_date AS DATE) AS day, count(*) AS rentals FROM rental r "
    "JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1, 2"
)

CUSTOMER_IDENTITY_CLUSTERS = "WITH RECURSIVE " + _with("customer")[len("WITH "):].rstrip() + (
    ", links AS (SELECT customer_id, 'e:' || lower(regexp_replace(email, '^" + _SPACE + "+|" + _SPACE
    + "+$', '', 'g')) AS attr FROM customer WHERE email IS NOT NULL UNION SELECT customer_id, 'c:' || "
    "customer_id_old FROM customer WHERE customer_id_old IS NOT NULL AND customer_id_old <> '' AND "
    "lower(customer_id_old) <> 'null'), edges AS (SELECT a.customer_id AS src, b.customer_id AS dst FROM links a "
    "JOIN links b ON a.attr = b.attr), reach(customer_id, label) AS (SELECT DISTINCT customer_id, customer_id "
    "FROM customer UNION SELECT e.dst, r.label FROM reach r JOIN edges e ON r.customer_id = e.src) "
    "SELECT customer_id, min(label) AS cluster_id FROM reach GROUP BY customer_id"
)

STORE_UTILISATION = _with("rental", "inventory") + (
    "SELECT h.store_id, r.month, c.copies, count(*) AS rented_copies, count(*) / c.copies AS utilisation "
    "FROM (SELECT DISTINCT inventory_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM rental) r "
    "JOIN (SELECT DISTINCT store_id, inventory_id FROM inventory) h ON r.inventory_id = h.inventory_id "
    "JOIN (SELECT store_id, count(DISTINCT inventory_id) AS copies FROM inventory GROUP BY store_id) c "
    "ON h.store_id = c.store_id GROUP BY h.store_id, r.month, c.copies"
)

CUSTOMER_CHURN = _with("rental") + (
    "SELECT customer_id, max(rental_date) AS last_rental, CAST(date_diff('month', "
    "date_trunc('month', max(rental_date)), date_trunc('month', (SELECT max(rental_date) FROM rental))) AS INTEGER) "
    "AS months_inactive, date_diff('month', date_trunc('month', max(rental_date)), "
    "date_trunc('month', (SELECT max(rental_date) FROM rental))) >= 6 AS churned FROM rental GROUP BY customer_id"
)

FILM_CATALOGUE_GAPS = _with("inventory", "film") + (
    "SELECT film_id, store_id, count(DISTINCT inventory_id) AS copies FROM inventory "
    "WHERE film_id NOT IN (SELECT film_id FROM film) GROUP BY film_id, store_id"
)

FILMS_RENTED_TOGETHER = _with("rental", "inventory") + (
    ", rented AS (SELECT DISTINCT customer_id, film_id FROM rental JOIN inventory USING (inventory_id)), "
    "films AS (SELECT film_id, count(*) AS n FROM rented GROUP BY 1), "
    "everyone AS (SELECT count(DISTINCT customer_id) AS n FROM rented) "
    "SELECT p.*, p.customers * e.n / (a.n * b.n::DOUBLE) AS lift FROM (SELECT r.film_id, s.film_id AS other_film_id, "
    "count(*) AS customers FROM rented r JOIN rented s ON r.customer_id = s.customer_id AND r.film_id < s.film_id "
    "GROUP BY 1, 2) p JOIN films a ON a.film_id = p.film_id JOIN films b ON b.film_id = p.other_film_id, everyone e "
    "WHERE p.customers >= 2 AND p.customers * 1000 >= e.n"
)

BY_QUERY = {
    "films_rented_together": FILMS_RENTED_TOGETHER,
    "coerce_int": COERCE_INT,
    "coerce_double": COERCE_DOUBLE,
    "keep_non_negative": KEEP_NON_NEGATIVE,
    "parse_timestamp": PARSE_TIMESTAMP,
    "trim_values": TRIM_VALUES,
    "fill_nulls": FILL_NULLS,
    "drop_duplicate_rows": DROP_DUPLICATE_ROWS,
    "clean_store": CLEAN_STORE,
    "clean_customer": CLEAN_CUSTOMER,
    "clean_film": CLEAN_FILM,
    "clean_inventory": CLEAN_INVENTORY,
    "clean_rental": CLEAN_RENTAL,
    "top_special_features": TOP_SPECIAL_FEATURES,
    "top_priced_films": TOP_PRICED_FILMS,
    "avg_rate_by_year": AVG_RATE_BY_YEAR,
    "avg_duration_by_feature": AVG_DURATION_BY_FEATURE,
    "top_customers": TOP_CUSTOMERS,
    "rentals_by_store": RENTALS_BY_STORE,
    "special_feature_counts": SPECIAL_FEATURE_COUNTS,
    "films_by_rating": FILMS_BY_RATING,
    "top_films_by_rentals": TOP_FILMS_BY_RENTALS,
    "top_films_per_store": TOP_FILMS_PER_STORE,
    "rentals_by_staff": RENTALS_BY_STAFF,
    "monthly_active_customers": MONTHLY_ACTIVE_CUSTOMERS,
    "rental_cohorts": RENTAL_COHORTS,
    "monthly_rentals_by_store": MONTHLY_RENTALS_BY_STORE,
    "rental_hold_time_by_store": RENTAL_HOLD_TIME_BY_STORE,
    "overdue_rentals": OVERDUE_RENTALS,
    "rental_date_anomalies": RENTAL_DATE_ANOMALIES,
    "films_never_rented": FILMS_NEVER_RENTED,
    "customers_without_rentals": CUSTOMERS_WITHOUT_RENTALS,
    "customer_rental_summary": CUSTOMER_RENTAL_SUMMARY,
    "customer_rental_gaps": CUSTOMER_RENTAL_GAPS,
    "cross_store_rentals": CROSS_STORE_RENTALS,
    "rentals_by_segment": RENTALS_BY_SEGMENT,
    "copies_per_film_store": COPIES_PER_FILM_STORE,
    "inventory_value_by_store": INVENTORY_VALUE_BY_STORE,
    "customers_by_store": CUSTOMERS_BY_STORE,
    "legacy_id_crosswalk": LEGACY_ID_CROSSWALK,
    "rate_year_regression": RATE_YEAR_REGRESSION,
    "trim_headers": TRIM_HEADERS,
    "require_columns": REQUIRE_COLUMNS,
    "null_token_to_null": NULL_TOKEN_TO_NULL,
    "row_count_audit": ROW_COUNT_AUDIT,
    "column_quality_profile": COLUMN_QUALITY_PROFILE,
    "rejected_rows_quarantine": REJECTED_ROWS_QUARANTINE,
    "conflicting_key_report": CONFLICTING_KEY_REPORT,
    "orphan_references": ORPHAN_REFERENCES,
    "primary_key_check": PRIMARY_KEY_CHECK,
    "conform_to_schema": CONFORM_TO_SCHEMA,
    "open_rentals": OPEN_RENTALS,
    "email_duplicates": EMAIL_DUPLICATES,
    "isolated_table_load": ISOLATED_TABLE_LOAD,
    "rental_etl_run": RENTAL_ETL_RUN,
    "rerun_after_stop": RERUN_AFTER_STOP,
    "publish_clean_parquet": PUBLISH_CLEAN_PARQUET,
    "create_declared_tables": CREATE_DECLARED_TABLES,
    "jdbc_append": JDBC_APPEND,
    "idempotent_rental_load": IDEMPOTENT_RENTAL_LOAD,
    "rental_upsert": RENTAL_UPSERT,
    "parquet_overwrite": PARQUET_OVERWRITE,
    "rental_stream_clean": RENTAL_STREAM_CLEAN,
    "rental_stream_store_counts": RENTAL_STREAM_STORE_COUNTS,
    "rental_stream_top_customers": RENTAL_STREAM_TOP_CUSTOMERS,
    "rental_stream_daily_counts": RENTAL_STREAM_DAILY_COUNTS,
    "customer_identity_clusters": CUSTOMER_IDENTITY_CLUSTERS,
    "store_utilisation": STORE_UTILISATION,
    "customer_churn": CUSTOMER_CHURN,
    "film_catalogue_gaps": FILM_CATALOGUE_GAPS,
}
