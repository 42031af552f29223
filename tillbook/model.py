"""Schemas and validation rules for the shop's six tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

# Allowed values for the four enum columns.
CHANNELS = ("organic", "paid_search", "social", "email", "referral")
STATUSES = ("completed", "cancelled")
PAYMENT_METHODS = ("card", "sbp", "wallet", "cash")
RETURN_REASONS = ("damaged", "wrong_item", "quality", "changed_mind")

# Row rules are evaluated on a single row; key rules depend on other rows.
ROW_RULES = ("type", "not_null", "allowed_values", "range")
KEY_RULES = ("unique", "foreign_key")
# Extra column on CSV input, holding the raw text of any record whose field count differs from the
# header's. Such a record fails the ``field_count`` rule regardless of its values.
CORRUPT_RECORD_COLUMN = "garbled"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``bounds`` is the right-hand side of a SQL comparison, ``parent`` names the table referenced by
    a foreign key, and a ``lenient`` numeric column parses non-numeric text as null.
    """

    name: str
    type: str = "string"
    unique: bool = False
    required: bool = True
    allowed: tuple[str, ...] = ()
    bounds: str | None = None
    parent: str | None = None
    lenient: bool = False

    @property
    def rules(self) -> list[str]:
        constraints = {
            "type": self.type != "string",
            "not_null": self.required,
            "allowed_values": self.allowed,
            "range": self.bounds,
            "unique": self.unique,
            "foreign_key": self.parent,
        }
        return [rule for rule, declared in constraints.items() if declared]


@dataclass(frozen=True)
class Table:
    """A table definition.

    The first column is the primary key; ``money`` names the column summed in load reports.
    """

    name: str
    fields: tuple[Field, ...]
    money: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def links(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def time(self) -> str | None:
        return next(
            (field.name for field in self.fields if field.type == "timestamp"), None
        )

    @property
    def schema(self) -> str:
        """The storage schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def delivery_schema(self) -> str:
        """The raw input schema as DDL: record number within the file, then unvalidated strings."""
        return ", ".join(
            ["record_no bigint", *(f"{name} string" for name in self.columns)]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in self.fields)
        )


CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", unique=True),
        Field("registered_at", "timestamp"),
        Field("city"),
        Field("acquisition_channel", allowed=CHANNELS),
    ),
)
PRODUCTS = Table(
    "products",
    (
        Field("product_id", unique=True),
        Field("product_name"),
        Field("category"),
        Field("unit_price", "decimal(10,2)", bounds="> 0"),
        Field("unit_cost", "decimal(10,2)", bounds=">= 0"),
    ),
    money="unit_price",
)
ORDERS = Table(
    "orders",
    (
        Field("order_id", unique=True),
        Field("customer_id", parent="customers"),
        Field("ordered_at", "timestamp"),
        Field("status", allowed=STATUSES),
        Field(
            "delivery_days",
            "int",
            required=False,
            bounds="BETWEEN 0 AND 60",
            lenient=True,
        ),
        Field("promo_code", required=False),
    ),
)
ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_item_id", unique=True),
        Field("order_id", parent="orders"),
        Field("product_id", parent="products"),
        Field("quantity", "int", bounds="> 0"),
        Field("unit_price", "decimal(10,2)", bounds="> 0"),
        Field("discount_pct", "decimal(5,4)", bounds="BETWEEN 0 AND 1"),
    ),
    money="unit_price",
)
PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", unique=True),
        Field("order_id", parent="orders"),
        Field("paid_at", "timestamp"),
        Field("payment_method", allowed=PAYMENT_METHODS),
        Field("amount", "decimal(12,2)", bounds=">= 0"),
    ),
    money="amount",
)
RETURNS = Table(
    "returns",
    (
        Field("return_id", unique=True),
        Field("order_item_id", parent="order_items"),
        Field("returned_at", "timestamp"),
        Field("reason", allowed=RETURN_REASONS),
        Field("refunded_amount", "decimal(12,2)", bounds=">= 0"),
    ),
    money="refunded_amount",
)

# In load order: every table comes after its parents.
TABLES = {
    t.name: t for t in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, RETURNS)
}


class Shop(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames, accessed as ``shop["orders"]`` or ``shop.orders``.

    Tables are opened lazily, so a job lists only the files of the tables it reads.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame], names: Iterable[str] = TABLES
    ):
        self._open_table = cache(open_table)
        self._names = tuple(names)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
