"""Generate synthetic data with common feed issues: nulls, blanks, duplicates, ties, malformed values and key skew."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, RETURNS
from tillhouse.plans.gold import KPIS

_MISSING = (None, "", " ", "NULL", "\tnan ", "null", "N/A")
_EDGE_CASE_NUMBERS = ("1e2", " 7 ", "-3.5", "1,250.00", "inf", "1d", "1e999", ".5", "0")
_EDGE_CASE_DATES = (
    "2024-02-30",
    "1970-01-01",
    "0024-01-05",
    "9999-12-31",
    " 2024-03-01",
    "soon",
    "2024-10-06 02:30:00",
)
_NAMES = (
    "Ann Lee",
    "ann lee",
    "Anne Lee",
    "Ann Lea",
    "Nan Lee",
    "Ann Le",
    "Zoë o'Neil",
    "Zoe O'NEIL",
    "Иван",
    "Иванн",
)
_LINEAGE = {
    "_source_file": pa.string(),
    "_file_extension": pa.string(),
    "_ingested_at": pa.timestamp("us"),
}


def write_edge_case_data(output_dir: Path, size: int = 1500) -> str:
    """Write `size` order lines plus duplicates, scaling the other tables to match. A size of 0 writes empty tables."""
    rng = random.Random(5)

    def maybe_corrupt(value: str, *edge_cases: str) -> str | None:
        return rng.choice((*_MISSING, *edge_cases)) if rng.random() < 0.12 else value

    def make_key(prefix: str, count: int) -> str | None:
        """Generate a skewed key, with one ID accounting for about a third of all rows."""
        return maybe_corrupt(
            f"{prefix}{0 if rng.random() < 0.35 else rng.randrange(count)}",
            f" {prefix}1",
            f"{prefix.lower()}2",
        )

    def make_timestamp() -> datetime:
        return datetime(2024, 12, 31, 8) - timedelta(
            days=rng.choice((rng.randrange(20), rng.randrange(0, 500, 20)))
        )

    def make_date() -> str | None:
        date_format = rng.choice(
            (
                "%Y-%m-%d",
                "%Y-%m-%d",
                "%Y-%m-%dT%H:%M:%S",
                "%Y/%m/%d",
                "%d/%m/%Y",
                "%m-%d-%Y",
            )
        )
        return maybe_corrupt(make_timestamp().strftime(date_format), *_EDGE_CASE_DATES)

    def make_number(max_value: int, decimals: int = 0) -> str | None:
        return maybe_corrupt(
            f"{rng.uniform(0, max_value):.{decimals}f}", *_EDGE_CASE_NUMBERS
        )

    def choose(*values: str) -> str | None:
        return maybe_corrupt(rng.choice(values))

    def make_order() -> tuple:
        status = choose("completed", " COMPLETED", "completed", "cancelled", "canceled")
        return (
            make_key("O", 200),
            make_key("C", 90),
            make_key("P", 30),
            make_number(5),
            make_number(90, 2),
            make_date(),
            status,
            make_number(40),
        )

    def make_product() -> tuple:
        name = choose("Red Mug", "Blue Pen")
        category = choose("Cups", "Pens")
        active = choose("Yes", "yes ", "NO", "Y")
        return (
            make_key("P", 28),
            name,
            category,
            make_number(9, 2),
            make_number(20, 2),
            make_number(50),
            choose("Acme", "Brill"),
            active,
        )

    def make_customer() -> tuple:
        email = choose(
            "none@shop.example",
            f"U{rng.randrange(150)}@mail.example",
            f"u{rng.randrange(150)}@mail.example",
        )
        city = choose(
            "oslo",
            "OSLO ",
            "Bern",
            f"town {rng.randrange(900)}",
            f"town {rng.randrange(900)}",
        )
        return (
            make_key("C", 85),
            choose(*_NAMES),
            email,
            city,
            make_date(),
            choose("gold", "Basic"),
        )

    def make_return() -> tuple:
        status = choose("approved", "Approved", "pending")
        return (
            make_key("R", 99),
            make_key("O", 210),
            make_key("P", 31),
            make_date(),
            choose("Broken", "broken"),
            make_number(99, 3),
            status,
        )

    for entity, make_record, count in (
        (ORDERS, make_order, size),
        (PRODUCTS, make_product, size // 12),
        (CUSTOMERS, make_customer, size // 2),
        (RETURNS, make_return, size // 6),
    ):
        records = [make_record() for _ in range(count)]
        rows = [
            (*record, f"{entity.name}.csv", "csv", make_timestamp())
            for record in records + records[: count // 10]
        ]
        _write(
            output_dir / f"raw_{entity.name}.parquet",
            dict.fromkeys(entity.columns, pa.string()) | _LINEAGE,
            rows + rows[:9],
        )

    def make_json_payload() -> str | None:
        fields = {
            "email": choose("a@mail.example"),
            "status": choose("completed", "Completed"),
            "unit_price": rng.choice((3, 2.5, "4", None, True)),
            "address": rng.choice(
                (
                    {"zone": 4},
                    {"zone": "07", "a/b~": {"c": {"d": {"e": {"f": []}}}}},
                    "none",
                    [1],
                )
            ),
            "shipping": rng.choice(
                ({"method": "express", "fee": 1}, {"method": "post"}, "express")
            ),
            "tags": rng.choice((["sale", "gift"], ["sale"], "gift", [["gift"]], [])),
        }
        text = json.dumps(dict(rng.sample(sorted(fields.items()), 5)))
        return (
            maybe_corrupt(text, text[:-3], text + "]", "[]", "{}", json.dumps(text))
            if rng.random() < 0.98
            else "{"
        )

    records = [
        (
            index,
            rng.choice(("orders", "customers")),
            make_json_payload(),
            make_timestamp(),
        )
        for index in range(size // 5)
    ]
    columns = {
        "record_id": pa.int64(),
        "entity": pa.string(),
        "raw_data": pa.string(),
        "_ingested_at": pa.timestamp("us"),
    }
    # Exclude bare nan payloads because DuckDB parses them as JSON numbers.
    _write(
        output_dir / "raw_records.parquet",
        columns,
        [row for row in records if row[2] != "\tnan "],
    )

    table_names = [
        None,
        "silver.orders",
        "silver.orders",
        "silver.customers",
        "silver.returns",
        *(kpi.table for kpi in KPIS),
    ]
    audit_entries = [
        (
            log_id,
            rng.choice(("big", "big", "Big")),
            make_timestamp(),
            "any",
            rng.choice(table_names),
            9,
            rng.choice((None, 0, 4, 8, 9, 17)),
            0,
            None,
        )
        for log_id in rng.sample(range(-99, 400_000), size // 2)
    ]
    columns = {
        "log_id": pa.int64(),
        "warehouse": pa.string(),
        "run_timestamp": pa.timestamp("us"),
    }
    columns |= dict.fromkeys(("layer", "table_name"), pa.string())
    columns |= dict.fromkeys(("rows_in", "rows_out", "bad_rows"), pa.int64())
    _write(
        output_dir / "audit_log.parquet",
        columns | {"notes": pa.string()},
        audit_entries,
    )

    paths = (
        "a/Web-Orders.CSV",
        "a/web orders.txt",
        "b/web_orders.json",
        "a/.csv",
        "a/x/y.csv",
        "top.csv",
        "a/_b.c.xls",
        "a/csv",
    )
    columns = {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "file_bytes": pa.binary(),
    }
    _write(
        output_dir / "landing_files.parquet",
        columns,
        [(path, make_timestamp(), b"id\n1") for path in paths[:size]],
    )
    return str(output_dir)


def _write(path: Path, columns: dict[str, pa.DataType], rows: list[tuple]) -> None:
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
        ),
        path,
    )
