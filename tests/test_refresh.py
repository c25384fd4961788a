"""End-to-end tests of the daily job on a small synthetic delivery with hand-computed expected results."""

import json
from datetime import date, datetime

import pytest

from tests.builders import write_landing_files, build_sheet_xml, workbook
from tests.compare import assert_same_rows
from tillhouse.__main__ import main
from tillhouse.plans.gold import GOLD_TIMESTAMP_COLUMN, KPIS
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.jdbc import JdbcStore
from tillhouse.storage.warehouse import Warehouse

NOW = datetime(2024, 4, 1, 8)

LANDING_FILES = {
    "monday/orders.csv": (
        "order_id,customer_id,product_id,quantity,unit_price,order_date,status,discount_pct,channel\n"
        "01,ana,tent,2,100,2024-03-01,COMPLETED,10,web\n"
        "01,ana,lamp,,20,01-03-2024, completed,,web\n"
        "02,,lamp,3,20,2024-03-01,pending,0,shop\n"
        "03,bo,tent,1,100,2024-03-02,Cancelled,0,web\n"
        "04,bo,lamp,1,20,someday,completed,50,web\n"
        "05,ana,tent,1,,2024-03-02,completed,0,web\n"
    ),
    "monday/products.xlsx": workbook(
        build_sheet_xml(
            [
                [
                    "product_id",
                    "product_name",
                    "category",
                    "cost_price",
                    "sell_price",
                    "stock_qty",
                    "is_active",
                ],
                ["tent", "Ridge Tent", "Camping", 60, 90, 4, "Yes"],
                ["lamp", " Lamp ", None, 5, 20, None, "no"],
                ["rope", "Rope", "Camping", 1, None, 7, "Yes"],
                ["peg", "NULL", "Camping", 1, 2, 9, "Yes"],
            ]
        )
    ),
    "monday/customers.json": json.dumps(
        [
            {
                "customer_id": "ana",
                "full_name": "ana o'hara",
                "city": "bergen",
                "tier": "PLUS",
                "email": None,
            },
            {
                "customer_id": "bo",
                "full_name": "",
                "city": "Bergen ",
                "signup_date": "never",
            },
            {"customer_id": "cy", "full_name": "Cy", "city": "Turku"},
            {"full_name": "No Id"},
        ]
    ),
    "monday/returns.txt": (
        "status|reason|refund_amount|return_date|return_id|order_id\n"
        "Approved|Torn|90|03/05/2024|r1|01\n"
        "approved|Torn||2024-03-06|r2|99\n"
        "pending||5|2024-03-06|r3|03\n"
        "pending|Torn|5|unknown|r4|04\n"
    ),
    "monday/readme.md": "not data",
}

EXPECTED_GOLD = {
    "gold.daily_revenue_summary": [
        (date(2024, 3, 1), 2, 260, 200, 0),
        (date(2024, 3, 2), 1, 100, 0, 1),
    ],
    "gold.product_performance": [
        ("tent", "Ridge Tent", "Camping", 33.33, 4, 2, 3, 280),
        ("lamp", "Lamp", None, 75, 0, 3, 5, 90),
        ("rope", "Rope", "Camping", None, 7, 0, 0, 0),
    ],
    "gold.customer_lifetime_value": [
        ("ana", "Ana O'Hara", "Bergen", "Plus", 2, 200, 100, datetime(2024, 3, 1), 2),
        ("bo", None, "Bergen", None, 2, 110, 55, datetime(2024, 3, 2), 1),
        ("cy", "Cy", "Turku", None, 0, 0, 0, None, 0),
    ],
    "gold.city_revenue_summary": [
        ("Bergen", 2, 3, 310, 77.5),
        ("Turku", 1, 0, 0, None),
    ],
    "gold.return_analysis": [("Torn", "approved", 2, 90, 45)],
}


@pytest.fixture
def landing(tmp_path):
    return LandingFolder(write_landing_files(tmp_path, LANDING_FILES))


def assert_gold_matches_expected(warehouse, tables=EXPECTED_GOLD):
    for table in tables:
        assert_same_rows(
            warehouse.read(table).drop(GOLD_TIMESTAMP_COLUMN), EXPECTED_GOLD[table]
        )


def get_tables_with_status(run, status):
    return {
        table for table, outcome in run.outcomes.items() if outcome.status == status
    }


def test_cli_refresh_sql_list_and_publish(
    spark, landing, tmp_path_factory, capsys, set_conf
):
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert main(["refresh", landing.path, root]) == 0
    assert (
        main(["sql", root, "SELECT sum(total_revenue) FROM gold.product_performance"])
        == 0
    )
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert "Ridge Tent" in stdout and "370.0" in stdout and "stock_cover" in stdout
    set_conf("spark.tillhouse.jdbc.url", "jdbc:derby:memory:reports;create=true")
    assert main(["publish", root]) == 0
    assert_gold_matches_expected(
        JdbcStore.from_settings(spark), [kpi.table for kpi in KPIS]
    )


def test_cli_watch_and_query(spark, landing, small_data, tmp_path_factory):
    root = tmp_path_factory.mktemp("results")
    assert (
        main(["watch", f"{landing.path}/monday", str(root / "warehouse"), "--flat"])
        == 0
    )
    assert Warehouse(spark, str(root / "warehouse")).read("bronze.orders").count() == 6
    assert main(["query", "limit_rows", small_data, "--output", str(root / "top")]) == 0
    assert spark.read.parquet(str(root / "top")).count() == 3
