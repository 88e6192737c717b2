"""Both stars as one release of thirteen tables with declared columns and checked rules.

Every load builds all tables afresh from its lines, the trees and the given members. Readers
switch to them together, and only if no rule is broken (``sources.releases``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import assign_dense_keys
from starloom.operators.rules import TableRules, require_rules, shape
from starloom.plans import finance as fin
from starloom.plans import sales as sal
from starloom.session import written
from starloom.sources.releases import Release, ReleaseStore

_MONEY = "DECIMAL(18,2)"
_LEVELS = ", ".join(f"level{i}_{part} STRING" for i in range(1, 4) for part in ("name", "type"))

WAREHOUSE_RULES = {
    "dim_product": TableRules("product_key BIGINT NOT NULL, stock_code STRING NOT NULL, description STRING",
                              (("product_key",), ("stock_code", "description"))),
    "dim_customer": TableRules("customer_key BIGINT NOT NULL, customer_id STRING NOT NULL, country STRING",
                               (("customer_key",), ("customer_id", "country"))),
    "dim_warehouse": TableRules("warehouse_key BIGINT NOT NULL, warehouse_location STRING NOT NULL",
                                (("warehouse_key",), ("warehouse_location",))),
    "dim_category": TableRules("category_key BIGINT NOT NULL, category STRING NOT NULL", (("category_key",), ("category",))),
    "dim_shipment": TableRules("shipment_key BIGINT NOT NULL, return_status STRING NOT NULL, shipment_provider STRING NOT NULL",
                               (("shipment_key",), ("return_status", "shipment_provider"))),
    "dim_order_info": TableRules("order_info_key BIGINT NOT NULL, order_priority STRING NOT NULL, "
                                 "payment_method STRING NOT NULL, sales_channel STRING NOT NULL",
                                 (("order_info_key",), ("order_priority", "payment_method", "sales_channel"))),
    "dim_invoice_date": TableRules("invoice_date_key BIGINT NOT NULL, invoice_date DATE NOT NULL", (("invoice_date_key",),)),
    "fact_sales": TableRules(
        "sales_id BIGINT NOT NULL, src_file STRING NOT NULL, src_row BIGINT NOT NULL, invoice_no STRING, "
        "product_key BIGINT NOT NULL, customer_key BIGINT NOT NULL, warehouse_key BIGINT NOT NULL, "
        "category_key BIGINT NOT NULL, shipment_key BIGINT NOT NULL, order_info_key BIGINT NOT NULL, date_key INT NOT NULL, "
        f"quantity INT, unit_price {_MONEY}, shipping_cost {_MONEY}, discount {_MONEY}",
        (("sales_id",), ("src_file", "src_row")),
        {f"{name}_key": (f"dim_{name}", f"{name}_key")
         for name in ("product", "customer", "warehouse", "category", "shipment", "order_info")}),
    "dim_gl_account": TableRules(
        f"gl_account_key BIGINT NOT NULL, gl_code BIGINT NOT NULL, gl_name STRING, currency STRING, {_LEVELS}, valid BOOLEAN NOT NULL",
        (("gl_account_key",), ("gl_code",))),
    "dim_cost_center": TableRules(
        f"cost_center_key BIGINT NOT NULL, cost_center_code STRING NOT NULL, name STRING, {_LEVELS}, valid BOOLEAN NOT NULL",
        (("cost_center_key",), ("cost_center_code",))),
    "dim_profit_center": TableRules(
        "profit_center_key BIGINT NOT NULL, profit_center_code STRING NOT NULL, name STRING, region STRING, city STRING, "
        f"service_line STRING, {_LEVELS}, level4_name STRING, level4_type STRING, level5_name STRING, level5_type STRING, "
        "valid BOOLEAN NOT NULL", (("profit_center_key",), ("profit_center_code",))),
    "dim_date": TableRules("date_key INT NOT NULL, txn_date DATE NOT NULL", (("date_key",),)),
    "fact_financial_transaction": TableRules(
        "profit_center_key BIGINT NOT NULL, cost_center_key BIGINT NOT NULL, gl_account_key BIGINT NOT NULL, "
        f"date_key INT NOT NULL, amount {_MONEY} NOT NULL, src_file STRING NOT NULL, src_row BIGINT NOT NULL",
        (("profit_center_key", "cost_center_key", "gl_account_key", "date_key"),),
        {"profit_center_key": ("dim_profit_center", "profit_center_key"), "cost_center_key": ("dim_cost_center", "cost_center_key"),
         "gl_account_key": ("dim_gl_account", "gl_account_key"), "date_key": ("dim_date", "date_key")}),
}


@dataclass(frozen=True)
class WarehouseInputs:
    """Raw lines of both feeds, the three trees and the members that already have keys."""

    sales_lines: DataFrame
    product_members: DataFrame
    customer_members: DataFrame
    ledger_lines: DataFrame
    gl_accounts: DataFrame
    cost_centers: DataFrame
    profit_centers: DataFrame


Write = Callable[[str, DataFrame], DataFrame]


def write_sales_star(inputs: WarehouseInputs, write: Write) -> Iterator[str]:
    """Build and write the shop star, table by table; yields each table's name when written."""
    accepted = written(sal.accepted_lines(sal.clean_sales_lines(inputs.sales_lines)), "release-sales")
    dimensions = {"product": (sal.PRODUCT_KEY, lambda: sal.product_dimension(accepted, inputs.product_members)),
                  "customer": (sal.CUSTOMER_KEY, lambda: sal.customer_dimension(accepted, inputs.customer_members))}
    for name, (key, natural_key) in sal.SMALL_DIMS.items():
        dimensions[name] = natural_key, lambda natural_key=natural_key, key=key: sal.small_dimension(accepted, natural_key, key)
    fact = accepted
    for name, (natural_key, build) in dimensions.items():
        members = write(f"dim_{name}", build())
        yield f"dim_{name}"
        fact = sal.resolve_members(fact, members, natural_key, f"{name}_key")
    write("dim_invoice_date", accepted.sparkSession.createDataFrame([], "invoice_date_key bigint, invoice_date date"))
    yield "dim_invoice_date"
    # Unique without a shuffle: each writing task numbers its rows in a range of its own.
    write("fact_sales", fact.withColumn("sales_id", F.monotonically_increasing_id()))
    yield "fact_sales"


def write_ledger_star(inputs: WarehouseInputs, write: Write) -> Iterator[str]:
    """Build and write the ledger star, table by table; yields each table's name when written."""
    staged = written(fin.stage_transactions(inputs.ledger_lines), "release-ledger")
    model = fin.build_finance_model(staged, inputs.gl_accounts, inputs.cost_centers, inputs.profit_centers)
    fact = model.fact.withColumn("date_key", fin.smart_date_key(F.col("txn_date")))
    for name, code, members in [("gl_account", "gl_code", model.dims.gl), ("cost_center", "cost_center_code", model.dims.cost),
                                ("profit_center", "profit_center_code", model.dims.profit)]:
        members = write(f"dim_{name}", assign_dense_keys(members, [code], f"{name}_key"))
        yield f"dim_{name}"
        fact = sal.resolve_members(fact, members, [code], f"{name}_key")
    write("dim_date", model.dim_date)
    yield "dim_date"
    write("fact_financial_transaction", fact)
    yield "fact_financial_transaction"


def release_warehouse(store: ReleaseStore, inputs: WarehouseInputs, after_table: Callable[[str], None] = lambda name: None) -> int:
    """Build, check and release all tables; returns the release's number.

    Raises before anything is released if a rule is broken. ``after_table`` is called with
    each table's name once it is written, to follow a run.
    """
    release = store.prepare()

    def write(name: str, rows: DataFrame) -> DataFrame:
        return release.write(name, shape(rows, WAREHOUSE_RULES[name]))

    for build in (write_sales_star, write_ledger_star):
        for name in build(inputs, write):
            after_table(name)
    check_release(release)
    return release.publish()


def check_release(release: Release) -> None:
    require_rules({name: release.read(name) for name in WAREHOUSE_RULES}, WAREHOUSE_RULES)
