"""Declared schemas of the nine raw tables of the sales database.

Each table is a flat ``StructType``. A field declared ``nullable=False`` is a
required value: ingestion sends rows with a null there to quarantine, and the
analyses may rely on it being present.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)
LINE_AMOUNT = DecimalType(38, 6)


def _table(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# (column, type, nullable) in the column order of the raw extracts.
TERRITORIES = _table(
    ("territory_id", LongType(), False),
    ("name", StringType(), False),
    ("country_region_code", StringType(), False),
    ("group_name", StringType(), False),
    ("modified_date", TimestampNTZType(), False),
)

PRODUCT_CATEGORIES = _table(
    ("category_id", LongType(), False),
    ("name", StringType(), False),
    ("modified_date", TimestampNTZType(), False),
)

PRODUCT_SUBCATEGORIES = _table(
    ("subcategory_id", LongType(), False),
    ("category_id", LongType(), False),
    ("name", StringType(), False),
    ("modified_date", TimestampNTZType(), False),
)

PRODUCTS = _table(
    ("product_id", LongType(), False),
    ("name", StringType(), False),
    ("product_number", StringType(), False),
    ("color", StringType(), True),
    ("size", StringType(), True),
    ("standard_cost", MONEY, False),
    ("list_price", MONEY, False),
    ("make_flag", BooleanType(), False),
    ("finished_goods_flag", BooleanType(), False),
    ("safety_stock_level", IntegerType(), False),
    ("reorder_point", IntegerType(), False),
    ("sell_start_date", TimestampNTZType(), False),
    ("sell_end_date", TimestampNTZType(), True),
    ("discontinued_date", TimestampNTZType(), True),
    ("subcategory_id", LongType(), True),
    ("modified_date", TimestampNTZType(), False),
)

PERSONS = _table(
    ("person_id", LongType(), False),
    ("person_type", StringType(), False),
    ("title", StringType(), True),
    ("first_name", StringType(), False),
    ("middle_name", StringType(), True),
    ("last_name", StringType(), True),
    ("suffix", StringType(), True),
    ("email_promotion", IntegerType(), False),
    ("modified_date", TimestampNTZType(), False),
)

STORES = _table(
    ("store_id", LongType(), False),
    ("name", StringType(), False),
    ("sales_person_id", LongType(), True),
    ("modified_date", TimestampNTZType(), False),
)

CUSTOMER_ACCOUNTS = _table(
    ("customer_id", LongType(), False),
    ("person_id", LongType(), True),
    ("store_id", LongType(), True),
    ("territory_id", LongType(), True),
    ("account_number", StringType(), False),
    ("modified_date", TimestampNTZType(), False),
)

ORDER_HEADERS = _table(
    ("order_id", LongType(), False),
    ("revision_number", IntegerType(), False),
    ("order_date", TimestampNTZType(), False),
    ("due_date", TimestampNTZType(), False),
    ("ship_date", TimestampNTZType(), True),
    ("status", IntegerType(), False),
    ("online_order_flag", BooleanType(), False),
    ("purchase_order_number", StringType(), True),
    ("account_number", StringType(), False),
    ("customer_id", LongType(), False),
    ("sales_person_id", LongType(), True),
    ("territory_id", LongType(), True),
    ("ship_method_id", IntegerType(), False),
    ("sub_total", MONEY, False),
    ("tax_amt", MONEY, False),
    ("freight", MONEY, False),
    ("total_due", MONEY, False),
    ("comment", StringType(), True),
    ("modified_date", TimestampNTZType(), False),
)

ORDER_LINES = _table(
    ("order_id", LongType(), False),
    ("order_line_id", LongType(), False),
    ("carrier_tracking_number", StringType(), True),
    ("order_qty", IntegerType(), False),
    ("product_id", LongType(), False),
    ("special_offer_id", IntegerType(), False),
    ("unit_price", MONEY, False),
    ("unit_price_discount", MONEY, False),
    ("line_total", LINE_AMOUNT, False),
    ("modified_date", TimestampNTZType(), False),
)

SHIPMENTS = _table(
    ("shipment_id", LongType(), False),
    ("order_id", LongType(), False),
    ("ship_method_id", IntegerType(), True),
    ("ship_date", TimestampNTZType(), False),
    ("received_date", TimestampNTZType(), False),
)

# Table name -> declared schema, in dependency order (catalog first, orders last).
SCHEMAS: dict[str, StructType] = {
    "territories": TERRITORIES,
    "product_categories": PRODUCT_CATEGORIES,
    "product_subcategories": PRODUCT_SUBCATEGORIES,
    "products": PRODUCTS,
    "persons": PERSONS,
    "stores": STORES,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
}

# The sales database and the warehouse's own report of parcels sent.
ALL_SCHEMAS = SCHEMAS | {"shipments": SHIPMENTS}

# Primary keys. order_headers holds several revisions per order; its current row is
# the highest revision_number. order_lines may hold exact copies of a line.
KEYS: dict[str, tuple[str, ...]] = {
    "territories": ("territory_id",),
    "product_categories": ("category_id",),
    "product_subcategories": ("subcategory_id",),
    "products": ("product_id",),
    "persons": ("person_id",),
    "stores": ("store_id",),
    "customer_accounts": ("customer_id",),
    "order_headers": ("order_id", "revision_number"),
    "order_lines": ("order_line_id",),
}


def required_columns(schema: StructType) -> list[str]:
    """Columns whose value may never be null."""
    return [f.name for f in schema.fields if not f.nullable]
