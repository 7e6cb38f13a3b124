"""Declarative specs of the five rental tables.

One spec per table holds, for each column, the cleaning rule it gets and the
type the target database declares for it, plus the required columns, the key
and the null fills applied before the rules. Recipes, the database DDL, the
type conformance check, the audit and the column profile are all derived from
these specs, so the five tables are data, not code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Cleaning rules a column can carry.
INT = "int"  # lenient 32-bit integer, row dropped when it fails
INT_NON_NEGATIVE = "int>=0"  # as INT, and the value must be >= 0
DOUBLE = "double"  # double, NaN and infinities allowed
DOUBLE_NON_NEGATIVE = "double>=0"  # as DOUBLE, and >= 0 (NaN counts as above all)
TIMESTAMP = "timestamp"  # exact yyyy-MM-dd HH:mm:ss, read as UTC
TRIM = "trim"  # ordinary spaces removed at both ends
KEEP = "keep"  # left as read

CHECKED_RULES = (INT, INT_NON_NEGATIVE, DOUBLE, DOUBLE_NON_NEGATIVE, TIMESTAMP)


@dataclass(frozen=True)
class Column:
    name: str
    rule: str
    declared: str  # the target database type, e.g. "VARCHAR(50)"
    long: bool = False  # may hold whole paragraphs


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[Column, ...]  # in the order the sheet exports them
    ddl_order: tuple[str, ...]  # in the order the database declares them
    require_all: bool = True
    fill_nulls: dict[str, str] = field(default_factory=dict)

    @property
    def sheet(self) -> str:
        return f"{self.name}_sheet"

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def long_texts(self) -> list[str]:
        """Columns whose values are too long to compare rows by them."""
        return [c.name for c in self.columns if c.long]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def declared(self) -> list[tuple[str, str]]:
        """(name, declared type) in the database's column order."""
        return [(n, self.column(n).declared) for n in self.ddl_order]


STORE = TableSpec(
    name="store",
    key="store_id",
    columns=(
        Column("store_id", INT, "INTEGER"),
        Column("manager_staff_id", INT, "INTEGER"),
        Column("address_id", INT, "INTEGER"),
        Column("last_update", TIMESTAMP, "TIMESTAMP"),
    ),
    ddl_order=("store_id", "manager_staff_id", "address_id", "last_update"),
)

CUSTOMER = TableSpec(
    name="customer",
    key="customer_id",
    columns=(
        Column("customer_id", INT, "INTEGER"),
        Column("store_id", INT, "INTEGER"),
        Column("first_name", TRIM, "VARCHAR(50)"),
        Column("last_name", TRIM, "VARCHAR(50)"),
        Column("email", TRIM, "VARCHAR(100)"),
        Column("address_id", INT, "INTEGER"),
        Column("active", KEEP, "INTEGER"),
        Column("create_date", TIMESTAMP, "DATE"),
        Column("last_update", TIMESTAMP, "TIMESTAMP"),
        Column("customer_id_old", TRIM, "VARCHAR(20)"),
        Column("segment", KEEP, "VARCHAR(50)"),
    ),
    ddl_order=(
        "customer_id", "active", "segment", "store_id", "address_id", "customer_id_old",
        "first_name", "last_name", "email", "create_date", "last_update",
    ),
    require_all=False,
)

FILM = TableSpec(
    name="film",
    key="film_id",
    columns=(
        Column("film_id", INT, "INTEGER"),
        Column("title", TRIM, "VARCHAR(100)"),
        Column("description", TRIM, "TEXT", long=True),
        Column("language_id", INT, "INTEGER"),
        Column("original_language_id", KEEP, "INTEGER"),
        Column("rental_duration", INT_NON_NEGATIVE, "INTEGER"),
        Column("rental_rate", DOUBLE_NON_NEGATIVE, "NUMERIC(5,2)"),
        Column("replacement_cost", DOUBLE, "NUMERIC(5,2)"),
        Column("length", INT_NON_NEGATIVE, "INTEGER"),
        Column("rating", TRIM, "VARCHAR(20)"),
        Column("release_year", INT, "INTEGER"),
        Column("num_voted_users", INT_NON_NEGATIVE, "INTEGER"),
        Column("special_features", TRIM, "TEXT"),
        Column("last_update", TIMESTAMP, "TIMESTAMP"),
    ),
    ddl_order=(
        "film_id", "title", "description", "language_id", "original_language_id",
        "rental_duration", "rental_rate", "replacement_cost", "length", "rating",
        "release_year", "num_voted_users", "special_features", "last_update",
    ),
)

INVENTORY = TableSpec(
    name="inventory",
    key="inventory_id",
    columns=(
        Column("inventory_id", INT, "INTEGER"),
        Column("film_id", INT, "INTEGER"),
        Column("store_id", INT, "INTEGER"),
        Column("last_update", TIMESTAMP, "TIMESTAMP"),
    ),
    ddl_order=("inventory_id", "film_id", "store_id", "last_update"),
    fill_nulls={"store_id": "0"},
)

RENTAL = TableSpec(
    name="rental",
    key="rental_id",
    columns=(
        Column("rental_id", INT, "INTEGER"),
        Column("rental_date", TIMESTAMP, "TIMESTAMP"),
        Column("inventory_id", INT, "INTEGER"),
        Column("customer_id", INT, "INTEGER"),
        Column("return_date", TIMESTAMP, "TIMESTAMP"),
        Column("staff_id", KEEP, "INTEGER"),
        Column("last_update", TIMESTAMP, "TIMESTAMP"),
    ),
    ddl_order=(
        "rental_id", "staff_id", "inventory_id", "customer_id", "rental_date",
        "return_date", "last_update",
    ),
)

# The five tables in the order a batch run processes and reports them.
TABLES: tuple[TableSpec, ...] = (STORE, CUSTOMER, FILM, INVENTORY, RENTAL)
BY_NAME = {t.name: t for t in TABLES}
