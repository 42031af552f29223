"""Small shop datasets for tests. All names, keys and corrupted values are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.model import CHANNELS, PAYMENT_METHODS, RETURN_REASONS, TABLES, Field

TableRows = dict[str, list[tuple]]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(5,4)": pa.decimal128(5, 4),
}

# Strings that are often corrupted in a CSV round trip.
EDGE_CASE_STRINGS = [
    "007",
    " padded ",
    "no\N{NO-BREAK SPACE}break\N{NO-BREAK SPACE}",
    'a "quoted", comma',
    '"',
    "back\\slash\\",
    'slash\\"quote',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nendings",
    "#hash",
    "quoted, with \0",
    "ёлка \N{BASKET}",
    "long " * 8000,
]


def write_data_folder(
    folder: Path, shop: TableRows, raw_records: TableRows | None = None
) -> str:
    """Write the shop and raw tables to a folder as Parquet. Omitted tables are written empty."""

    def write_table(name: str, rows: list[tuple], fields: list[tuple]) -> None:
        columns = [[row[n] for row in rows] for n in range(len(fields))]
        pq.write_table(
            pa.table(columns, schema=pa.schema(fields)), folder / f"{name}.parquet"
        )

    for name, table in TABLES.items():
        typed_fields = [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
        raw_fields = [
            ("record_no", pa.int64()),
            *((column, pa.string()) for column in table.columns),
        ]
        write_table(f"shop_{name}", shop.get(name, []), typed_fields)
        write_table(f"raw_{name}", (raw_records or {}).get(name, []), raw_fields)
    return str(folder)


def instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def parse_csv_rows(table_name: str, text: str) -> list[tuple]:
    """Parse indented CSV text into typed rows, filling missing columns with valid defaults."""

    def parse_field(field: Field, record: dict, row_index: int):
        defaults = {
            "string": f"k{row_index}",
            "timestamp": "2024-01-01",
            "decimal(5,4)": "0",
        }
        raw_value = record.get(
            field.name, next(iter(field.allowed), defaults.get(field.type, "1"))
        )
        parse = {"string": str, "int": int, "timestamp": instant}.get(
            field.type, Decimal
        )
        return parse(raw_value) if raw_value else None

    records = csv.DictReader(line.strip() for line in text.strip().splitlines())
    return [
        tuple(
            parse_field(field, record, row_index) for field in TABLES[table_name].fields
        )
        for row_index, record in enumerate(records)
    ]


def to_raw_records(shop: TableRows) -> TableRows:
    """Convert typed rows to raw string records, each prefixed with its record number."""

    def to_string(value) -> str | None:
        if isinstance(value, datetime):
            return value.isoformat()
        return None if value is None else str(value)

    return {
        name: [
            (record_no, *map(to_string, row)) for record_no, row in enumerate(rows, 1)
        ]
        for name, rows in shop.items()
    }


def make_example_shop() -> TableRows:
    """Build a valid shop dataset small enough to verify every report by hand."""
    tables = {
        "customers": """
            customer_id,city,acquisition_channel
            C1,Avon,organic
            C2,Brook,organic
            C3,Avon,social
            C4,Cliff,email
            C5,Brook,social
            C6,Cliff,paid_search
            C7,Avon,referral
            C8,Brook,email""",
        "products": """
            product_id,product_name,category,unit_price,unit_cost
            P1,Wok,Kitchen,100.00,40.00
            P2,Quilt,Textile,50.00,20.00
            P3,Quilt,Textile,60.00,25.00
            P4,Clock,Decor,200.00,80.00
            P5,Crate,Storage,10.00,4.00""",
        "orders": """
            order_id,customer_id,ordered_at,status
            O01,C1,2024-01-10,completed
            O02,C1,2024-02-01T01:30:00+03:00,completed
            O03,C1,2024-07-15,completed
            O04,C1,2024-08-20,completed
            O05,C2,2024-01-20,completed
            O06,C2,2024-02-10,completed
            O07,C2,2024-02-15,completed
            O08,C3,2024-02-05,completed
            O09,C3,2024-06-04,completed
            O10,C4,2024-06-03,completed
            O11,C5,2024-08-10,completed
            O12,C6,2024-03-01,cancelled
            O13,C8,2024-04-01,completed
            O14,C2,2024-08-30,cancelled""",
        "order_items": """
            order_item_id,order_id,product_id,quantity,unit_price,discount_pct
            I01,O01,P1,10,100.00,0
            I02,O01,P2,20,50.00,0.10
            I03,O02,P1,5,100.00,0.20
            I04,O03,P3,10,60.00,0
            I05,O04,P1,10,90.00,0
            I06,O05,P4,1,200.00,0
            I07,O06,P5,28,10.00,0
            I08,O07,P5,1,10.10,0.05
            I09,O08,P1,3,100.00,0.15
            I10,O09,P1,2,100.00,0
            I11,O10,P1,1,100.00,0
            I12,O11,P1,1,100.00,0.05
            I13,O12,P1,1,100.00,0""",
        "payments": """
            payment_id,order_id,amount
            Y01,O01,1000.00
            Y02,O01,900.00
            Y03,O02,400.00
            Y04,O03,600.00
            Y05,O04,900.00
            Y06,O05,200.00
            Y07,O06,280.00
            Y08,O07,9.60
            Y09,O08,255.00
            Y10,O09,200.00
            Y11,O10,100.00
            Y12,O11,95.00""",
        "returns": """
            return_id,order_item_id,refunded_amount
            X1,I02,450.00
            X2,I02,100.00
            X3,I06,200.00
            X4,I13,100.00""",
    }
    return {name: parse_csv_rows(name, text) for name, text in tables.items()}


def make_edge_case_shop(seed: int = 1) -> TableRows:
    """Build a shop dataset that satisfies only the unique-key and not-null constraints.

    It includes orphan rows, invalid categorical values, negative amounts, keys that sort
    differently in UTF-8 and UTF-16, tied timestamps, day boundaries, empty months and orders after
    year-end. Every foreign key is skewed, with one hot key accounting for a third of the rows.
    """
    rng = random.Random(seed)
    pick = rng.choice

    def make_keys(prefix: str, count: int) -> list[str]:
        edge_case_suffixes = ["\N{FULLWIDTH TILDE}", "\N{BASKET}", "07", "7 ", "'"]
        return [f"{prefix}{n}" for n in [*range(count), *edge_case_suffixes]] + [""]

    def pick_skewed_key(keys: list[str]) -> str:
        return rng.choices([keys[0], pick(keys), "unknown"], [10, 19, 1])[0]

    def pick_decimal(*choices: str) -> Decimal:
        return Decimal(pick(choices))

    def pick_timestamp() -> datetime:
        day_offset = pick(
            [
                rng.randrange(100),
                rng.randrange(400, 800),
                pick([486, 576, 577, 578, 670, 762]),
            ]
        )
        second_of_day = pick([0, 0, 86_399.999999, 9_000, rng.randrange(86_400)])
        return instant("2023-12-01") + timedelta(days=day_offset, seconds=second_of_day)

    customer_ids = make_keys("c", 60)
    product_ids = make_keys("p", 14)
    order_ids = make_keys("o", 700)
    item_ids = make_keys("l", 2_400)
    order_timestamps = {
        order_id: pick_timestamp() for order_id in [*order_ids, "unknown"]
    }
    order_id_by_item = {item_id: pick_skewed_key(order_ids) for item_id in item_ids}
    cities = [
        "Avon",
        "AVON",
        " avon\N{NO-BREAK SPACE}",
        "\tAvon",
        "Ёлка",
        "Café",
        "Café",
        " ",
    ]
    statuses = ["completed"] * 12 + ["cancelled", "Completed", "", "completed "]
    promo_codes = [
        None,
        None,
        "",
        " ",
        "moss",
        "MOSS ",
        "уют",
        "NA",
        *EDGE_CASE_STRINGS[:-1],
    ]
    payment_delays = [-0.000001, 0, 0, 300, 600, 600.000001, 720, 720.000001, 200_000]
    return {
        "customers": [
            (c, pick_timestamp(), pick(cities), pick([*CHANNELS, "ALL", ""]))
            for c in customer_ids
        ],
        "products": [
            (
                product_id,
                pick(["Wok", "wok", "Wok ", "Quilt", *EDGE_CASE_STRINGS]),
                pick(["Rugs", "rugs", "ALL", "", "Bath, spa"]),
                pick_decimal("9.99", "20"),
                pick_decimal("0", "4.35", "50", "-1"),
            )
            for product_id in [*product_ids, "unsold"]
        ],
        "orders": [
            (
                order_id,
                pick_skewed_key(customer_ids[:-8] + customer_ids[-6:]),
                order_timestamps[order_id],
                "completed" if order_id == order_ids[0] else pick(statuses),
                pick([None, 0, 1, 2, 5, 61, -3]),
                pick(promo_codes),
            )
            for order_id in order_ids
        ],
        "order_items": [
            (
                item_id,
                order_id_by_item[item_id],
                pick_skewed_key(product_ids),
                pick([1, 1, 1, 2, 3, 40, 0, -2]),
                pick_decimal("10.10", "10.11", "0.01", "99.99", "0", "-5.05"),
                pick_decimal("0", "0", "0.05", "0.3333", "1", "1.5", "-0.1"),
            )
            for item_id in item_ids
        ],
        "payments": [
            (
                payment_id,
                order_id := pick_skewed_key(order_ids),
                order_timestamps[order_id] + timedelta(seconds=pick(payment_delays)),
                pick([*PAYMENT_METHODS, "Card"]),
                pick_decimal("9.60", "9.60", "10.10", "0", "-3"),
            )
            for payment_id in make_keys("y", 700)
        ],
        "returns": [
            (
                return_id,
                item_id := pick_skewed_key(item_ids),
                order_timestamps[order_id_by_item.get(item_id, "unknown")]
                + timedelta(days=pick([-1, 0, 3, 30, 30.001])),
                pick([*RETURN_REASONS, "Damaged"]),
                pick_decimal("0", "4.80", "9.60", "5.05", "500", "-2"),
            )
            for return_id in make_keys("r", 400)
        ],
    }


def make_dirty_records(shop: TableRows, seed: int = 1) -> TableRows:
    """Generate raw records with duplicates, updates, inserts and deliberately corrupted fields."""
    rng = random.Random(seed)
    dirty_values = {
        "string": ["NA", "", None, " ", "none", "new-1", "new-2"],
        "timestamp": [
            "2024-02-30",
            "2024-02-29",
            "2025-03-09 02:30:00",
            "2031-05-01T00:30:00.5+18:00",
            "2024-01-01T00:00:00+18:01",
            "2024-01-01T24:00:00",
            "2024-01-01\n",
            "null",
        ],
        "number": [
            "3.0",
            "3.5",
            "+01",
            "0.004",
            "-0.004",
            "1e2",
            " 1",
            "9" * 45,
            "soon",
            "NaN",
        ],
    }
    records_by_table = {}
    for name, rows in to_raw_records(shop).items():
        records = []
        for row_index in range(len(rows) * 2):
            values = list(rng.choice(rows)[1:])
            if rng.random() < 0.3:
                values[0] = rng.choice(
                    [rows[0][1], f"new-{rng.randrange(9)}", rng.choice(rows)[1]]
                )
            for position, field in enumerate(TABLES[name].fields):
                if rng.random() < 0.05:
                    values[position] = rng.choice(
                        dirty_values.get(field.type, dirty_values["number"])
                    )
            records += [(3 * row_index, *values)] * rng.choice([1] * 9 + [3])
        records_by_table[name] = rng.sample(records, len(records))
    return records_by_table
