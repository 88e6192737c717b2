"""Nightly shop load: raw lines -> cleaned lines -> six dimensions -> sales fact.

``clean_sales_lines`` types every distinct (src_file, src_row) line and classifies it:
``skipped`` when a required field is missing, ``rejected`` when a value cannot be held
by the targets (too long text, 32-bit overflow, money overflow or infinity), else
``accepted``. Only accepted lines create dimension members and fact rows.

The product and customer dimensions extend existing member tables: existing keys stay,
new natural keys get keys above the largest existing key (``upsert_members``). The
four small dimensions get dense keys in natural-key order. The fact resolves members by
null-safe equi-joins on the natural keys; AQE picks broadcast for small dimensions and
splits skewed join partitions (one customer holds a large share of the lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    clean_text,
    int32_from_parts,
    int32_parts,
    money_from_parts,
    money_parts,
    parse_day_first,
    smart_date_key,
)
from starloom.operators.keys import assign_dense_keys, upsert_members

# Raw column -> cleaned field name.
FIELD_OF_COLUMN = {
    "InvoiceNo": "invoice_no", "StockCode": "stock_code", "Description": "description",
    "Quantity": "quantity", "InvoiceDate": "invoice_date", "UnitPrice": "unit_price",
    "CustomerID": "customer_id", "Country": "country", "Discount": "discount",
    "PaymentMethod": "payment_method", "ShippingCost": "shipping_cost",
    "Category": "category", "SalesChannel": "sales_channel",
    "ReturnStatus": "return_status", "ShipmentProvider": "shipment_provider",
    "WarehouseLocation": "warehouse_location", "OrderPriority": "order_priority",
}

# Fields a line must carry to be loaded.
REQUIRED_FIELDS = ["stock_code", "warehouse_location", "category", "return_status",
                   "shipment_provider", "customer_id", "order_priority", "payment_method",
                   "sales_channel", "invoice_date"]

# Largest text length the target columns hold; other text fields hold 50.
TEXT_LIMITS = {"description": 255, "warehouse_location": 100, "category": 100,
               "shipment_provider": 100, "country": 100, "payment_method": 100,
               "sales_channel": 100}
DEFAULT_TEXT_LIMIT = 50
TEXT_FIELDS = ["invoice_no", "stock_code", "description", "customer_id", "country",
               "payment_method", "category", "sales_channel", "return_status",
               "shipment_provider", "warehouse_location", "order_priority"]
MONEY_FIELDS = ["unit_price", "discount", "shipping_cost"]

CLEAN_COLUMNS = ["src_file", "src_row", "status", "reason", "invoice_no", "stock_code",
                 "description", "quantity", "invoice_date", "date_key", "unit_price",
                 "customer_id", "country", "discount", "payment_method", "shipping_cost",
                 "category", "sales_channel", "return_status", "shipment_provider",
                 "warehouse_location", "order_priority"]

# The four small dimensions: name -> (key column, natural key).
SMALL_DIMS = {
    "warehouse": ("warehouse_key", ["warehouse_location"]),
    "category": ("category_key", ["category"]),
    "shipment": ("shipment_key", ["return_status", "shipment_provider"]),
    "order_info": ("order_info_key", ["order_priority", "payment_method", "sales_channel"]),
}
PRODUCT_KEY = ["stock_code", "description"]
CUSTOMER_KEY = ["customer_id", "country"]

FACT_COLUMNS = ["src_file", "src_row", "invoice_no", "stock_code", "description",
                "customer_id", "country", "warehouse_location", "category", "return_status",
                "shipment_provider", "order_priority", "payment_method", "sales_channel",
                "date_key", "quantity", "unit_price", "shipping_cost", "discount",
                "product_key", "customer_key"]


def clean_sales_lines(raw: DataFrame) -> DataFrame:
    """Typed, classified shop lines: one row per distinct (src_file, src_row).

    Each projection reads the previous one's columns, so every regular expression runs once
    per cell: cleaned text, then parsed parts, then values and flags. The cells are cleaned as
    one array: written out for each column, the steps fill a compiled method of over 8,000
    bytes, which the JVM only interprets. Repeated deliveries are dropped last: only the
    columns a query uses are shuffled, and its filters read finished columns instead of
    parsing the text again.
    """
    column_of = {f: c for c, f in FIELD_OF_COLUMN.items()}
    fields = [*TEXT_FIELDS, "quantity", "invoice_date", *MONEY_FIELDS]
    cells = raw.select("src_file", "src_row",
                       F.transform(F.array(*[column_of[f] for f in fields]), clean_text).alias("_cells"))
    # Past the text fields the limits end, and a length compared with none is not too long.
    limits = F.array(*[F.lit(TEXT_LIMITS.get(f, DEFAULT_TEXT_LIMIT)) for f in TEXT_FIELDS])
    over_limit = F.zip_with("_cells", limits, lambda cell, limit: F.coalesce(F.length(cell) > limit, F.lit(False)))
    text = cells.select("src_file", "src_row", F.array_contains(over_limit, True).alias("_too_long"),
                        *[F.get("_cells", F.lit(i)).alias(f) for i, f in enumerate(fields)])
    q_ok, q_big = int32_parts(F.col("quantity"))
    money_cols = []
    for m in MONEY_FIELDS:
        ok, inf, exact = money_parts(F.col(m))
        money_cols += [ok.alias(f"_{m}_ok"), inf.alias(f"_{m}_inf"), exact.alias(f"_{m}_exact")]
    parts = text.select(
        "src_file", "src_row", *TEXT_FIELDS,
        q_ok.alias("_q_ok"), q_big.alias("_q_big"), *money_cols,
        parse_day_first(F.col("invoice_date")).cast("date").alias("invoice_date"),
        "_too_long")
    quantity, quantity_oor = int32_from_parts(F.col("_q_ok"), F.col("_q_big"))
    money = {m: money_from_parts(F.col(f"_{m}_ok"), F.col(f"_{m}_inf"), F.col(f"_{m}_exact"))
             for m in MONEY_FIELDS}
    typed = parts.select(
        "src_file", "src_row", *TEXT_FIELDS, "invoice_date", "_too_long",
        quantity.alias("quantity"), quantity_oor.alias("_quantity_oor"),
        *[money[m][0].alias(m) for m in MONEY_FIELDS],
        *[money[m][1].alias(f"_{m}_oor") for m in MONEY_FIELDS])
    missing = None
    for f in REQUIRED_FIELDS:
        part = F.col(f).isNull()
        missing = part if missing is None else missing | part
    too_long = F.col("_too_long")
    out_of_range = F.col("_quantity_oor")
    for m in MONEY_FIELDS:
        out_of_range = out_of_range | F.col(f"_{m}_oor")
    reason = (F.when(missing, "missing_required").when(too_long, "too_long")
              .when(out_of_range, "out_of_range"))
    status = (F.when(missing, "skipped").when(too_long | out_of_range, "rejected")
              .otherwise("accepted"))
    return typed.select(
        "src_file", "src_row", status.alias("status"), reason.alias("reason"),
        "invoice_no", "stock_code", "description", "quantity", "invoice_date",
        smart_date_key(F.col("invoice_date")).alias("date_key"), "unit_price",
        "customer_id", "country", "discount", "payment_method", "shipping_cost",
        "category", "sales_channel", "return_status", "shipment_provider",
        "warehouse_location", "order_priority").dropDuplicates(["src_file", "src_row"])


def accepted_lines(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("status") == "accepted")


def line_net(quantity: Column | None = None) -> Column:
    """quantity x unit_price x (1 - discount), exact decimal; NULL discount counts as 0."""
    q = F.col("quantity") if quantity is None else quantity
    return (q.cast("decimal(38,10)") * F.col("unit_price")
            * (F.lit(1) - F.coalesce(F.col("discount"), F.lit(0))))


def money_sum(c: Column) -> Column:
    """Exact sum rounded half up to cents, 0 over no values."""
    return F.round(F.coalesce(F.sum(c), F.lit(0)), 2).cast("decimal(38,2)")


def small_dimension(accepted: DataFrame, natural_key: list[str], key_col: str) -> DataFrame:
    """One member per distinct value set with dense keys 1..n in natural-key order."""
    members = accepted.groupBy(*natural_key).agg(
        F.count(F.lit(1)).alias("lines"), F.min("date_key").alias("first_date_key"))
    keyed = assign_dense_keys(members, natural_key, key_col)
    return keyed.select(key_col, *natural_key, "lines", "first_date_key")


def product_dimension(accepted: DataFrame, product_members: DataFrame) -> DataFrame:
    incoming = accepted.groupBy(*PRODUCT_KEY).agg(F.count(F.lit(1)).alias("lines"))
    return upsert_members(product_members, incoming, PRODUCT_KEY, "product_key").select(
        "product_key", *PRODUCT_KEY, "is_new", "lines")


def customer_dimension(accepted: DataFrame, customer_members: DataFrame) -> DataFrame:
    incoming = accepted.groupBy(*CUSTOMER_KEY).agg(F.count(F.lit(1)).alias("lines"))
    return upsert_members(customer_members, incoming, CUSTOMER_KEY, "customer_key").select(
        "customer_key", *CUSTOMER_KEY, "is_new", "lines")


def resolve_members(lines: DataFrame, dim: DataFrame, natural_key: list[str],
                    key_col: str) -> DataFrame:
    """Attach ``key_col`` by a null-safe equi-join on the natural key."""
    d = dim.select(*[F.col(c).alias(f"_d_{c}") for c in natural_key], key_col)
    cond = None
    for c in natural_key:
        part = lines[c].eqNullSafe(d[f"_d_{c}"])
        cond = part if cond is None else cond & part
    return lines.join(d, cond, "left").drop(*[f"_d_{c}" for c in natural_key])


def load_counters(clean: DataFrame) -> DataFrame:
    """One row of run counters; ``inserted_reported`` is accepted plus rejected lines."""
    counts = clean.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "rejected").alias("rejected"))
    return counts.select("lines_read", "accepted", "skipped", "rejected",
                         (F.col("accepted") + F.col("rejected")).alias("inserted_reported"))
