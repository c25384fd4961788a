"""The four retail entities and their cleaning rules. Adding another requires only a new declaration."""

from functools import partial

from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date, parse_date_dayfirst
from tillhouse.functions.money import margin_pct, net_revenue
from tillhouse.functions.numbers import parse_integer, parse_number
from tillhouse.functions.text import clean_string, lower_case, title_case, yes_no_flag
from tillhouse.operators.cleaning import Entity
from tillhouse.sources.landing import SEMI_STRUCTURED, STRUCTURED

UNKNOWN_CUSTOMER = "UNKNOWN"

ORDERS = Entity(
    name="orders",
    route=STRUCTURED,
    columns=(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "order_date",
        "status",
        "discount_pct",
    ),
    key=("order_id", "product_id"),
    rules={
        "customer_id": clean_string,
        "quantity": parse_integer,
        "unit_price": parse_number,
        "order_date": parse_date_dayfirst,
        "status": lower_case,
        "discount_pct": parse_number,
    },
    required=("order_id", "product_id", "unit_price"),
    defaults={"customer_id": UNKNOWN_CUSTOMER, "quantity": 1, "discount_pct": 0},
    derived={
        "net_revenue": lambda: net_revenue(
            F.col("unit_price"), F.col("quantity"), F.col("discount_pct")
        )
    },
)

PRODUCTS = Entity(
    name="products",
    route=STRUCTURED,
    columns=(
        "product_id",
        "product_name",
        "category",
        "cost_price",
        "sell_price",
        "stock_qty",
        "supplier",
        "is_active",
    ),
    key=("product_id",),
    rules={
        "product_name": clean_string,
        "category": clean_string,
        "cost_price": parse_number,
        "sell_price": parse_number,
        "stock_qty": parse_integer,
        "is_active": yes_no_flag,
    },
    required=("product_id", "product_name"),
    defaults={"stock_qty": 0},
    derived={
        "margin_pct": lambda: margin_pct(F.col("sell_price"), F.col("cost_price"))
    },
)

CUSTOMERS = Entity(
    name="customers",
    route=SEMI_STRUCTURED,
    columns=("customer_id", "full_name", "email", "city", "signup_date", "tier"),
    key=("customer_id",),
    rules={
        "full_name": title_case,
        "email": lower_case,
        "city": title_case,
        "signup_date": partial(parse_date, strip=True),
        "tier": title_case,
    },
    required=("customer_id",),
)

RETURNS = Entity(
    name="returns",
    route=SEMI_STRUCTURED,
    columns=(
        "return_id",
        "order_id",
        "product_id",
        "return_date",
        "reason",
        "refund_amount",
        "status",
    ),
    key=("return_id",),
    rules={
        "return_date": partial(parse_date, strip=True),
        "reason": clean_string,
        "refund_amount": parse_number,
        "status": lower_case,
    },
    required=("return_id", "return_date", "order_id"),
    defaults={"refund_amount": 0},
)

ENTITIES = (ORDERS, PRODUCTS, CUSTOMERS, RETURNS)
