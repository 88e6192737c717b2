"""Writing the stars: run-partitioned dimension and fact tables with stable keys.

Each table lives in a folder with one ``run=<id>`` partition per load run. A run only
ever (over)writes its own partition, so a retried or restarted run replaces exactly what
its failed attempt wrote, and earlier runs are never touched:

- dimensions: a run writes the members it adds; existing members (all other runs) keep
  their keys, new natural keys get keys above the largest existing key;
- facts: a run writes the grains (finance) or lines (sales) not already present in
  other runs.

Reading a table folder yields the union of all runs with a ``run`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import assign_dense_keys, null_safe_join_condition
from starloom.plans import finance as fin
from starloom.plans import sales as sal
from starloom.session import materialize, written

FINANCE_DIMS = {
    "dim_gl_account": ("gl_account_key", ["gl_code"]),
    "dim_cost_center": ("cost_center_key", ["cost_center_code"]),
    "dim_profit_center": ("profit_center_key", ["profit_center_code"]),
}


def committed_runs(spark: SparkSession, path: str) -> list[str]:
    """Folders of finished runs; a run that was stopped while writing has no success mark."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    runs = [status.getPath() for status in fs.listStatus(folder)
            if status.getPath().getName().startswith("run=")]
    return [run.toString() for run in runs if fs.exists(jvm.org.apache.hadoop.fs.Path(run, "_SUCCESS"))]


def read_runs(spark: SparkSession, path: str, exclude_run: int | None = None) -> DataFrame | None:
    """All finished runs of a table folder (optionally without one run), or None when empty."""
    runs = committed_runs(spark, path)
    if not runs:
        return None
    df = spark.read.option("basePath", path).parquet(*runs)
    return df if exclude_run is None else df.filter(F.col("run") != exclude_run)


def write_run(df: DataFrame, path: str, run: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/run={run}")


def upsert_dimension(spark: SparkSession, path: str, members: DataFrame,
                     natural_key: list[str], key_col: str, run: int,
                     seed: DataFrame | None = None) -> DataFrame:
    """Add new members of ``members`` to the dimension at ``path`` as run ``run``.

    ``seed`` (key column + natural key + attributes) is written as run 0 when the table
    is empty, so given members keep their keys. Members that an earlier attempt of the same
    run wrote keep theirs too. Returns the whole dimension after the run.
    """
    if seed is not None and read_runs(spark, path) is None:
        write_run(seed, path, 0)
    existing = read_runs(spark, path)
    attrs = [c for c in members.columns if c not in natural_key and c != key_col]
    if existing is None:
        fresh_base = 0
        new = members
    else:
        fresh_base = existing.agg(F.max(key_col)).first()[0] or 0
        cond = null_safe_join_condition(members, existing, natural_key)
        new = members.join(existing, cond, "left_anti")
    new = materialize(new.select(*natural_key, *attrs))
    keyed = (new.withColumn(key_col, F.lit(None).cast("bigint")) if new.isEmpty()
             else assign_dense_keys(new, natural_key, key_col, start=fresh_base + 1))
    rows = keyed.select(key_col, *natural_key, *attrs)
    if any(folder.endswith(f"/run={run}") for folder in committed_runs(spark, path)):
        repeated = existing.filter(F.col("run") == run).select(*rows.columns)
        rows = materialize(rows.unionByName(repeated))  # read before the run is overwritten
    write_run(rows, path, run)
    return read_runs(spark, path)


def _key_lookup(fact: DataFrame, dim: DataFrame, natural_key: list[str],
                key_col: str) -> DataFrame:
    # A natural key listed twice among existing members resolves to its smallest key.
    d = (dim.groupBy(*natural_key).agg(F.min(key_col).alias(key_col))
         .select(*[F.col(c).alias(f"_k_{c}") for c in natural_key], key_col))
    cond = None
    for c in natural_key:
        part = fact[c].eqNullSafe(d[f"_k_{c}"])
        cond = part if cond is None else cond & part
    return fact.join(d, cond, "left").drop(*[f"_k_{c}" for c in natural_key])


def run_finance_load(spark: SparkSession, raw: DataFrame, gl_accounts: DataFrame,
                     cost_centers: DataFrame, profit_centers: DataFrame, target: str,
                     run: int = 1) -> DataFrame:
    """Nightly ledger load into ``target``; returns rows per written table.

    Staging tables are replaced; dimensions are upserted keeping existing keys (the
    first written member of a code wins); fact rows are inserted for grains not yet
    loaded by another run, keyed by the dimensions' surrogate keys.
    """
    fin.stage_transactions(raw).write.mode("overwrite").parquet(f"{target}/stg_transaction")
    staged = spark.read.parquet(f"{target}/stg_transaction")
    m = fin.build_finance_model(staged, gl_accounts, cost_centers, profit_centers)
    gl_accounts.write.mode("overwrite").parquet(f"{target}/stg_gl_account")
    cost_centers.write.mode("overwrite").parquet(f"{target}/stg_cost_center")
    profit_centers.write.mode("overwrite").parquet(f"{target}/stg_profit_center")

    built = {"dim_gl_account": m.dims.gl, "dim_cost_center": m.dims.cost,
             "dim_profit_center": m.dims.profit}
    dims = {}
    for name, (key_col, natural_key) in FINANCE_DIMS.items():
        dims[name] = upsert_dimension(spark, f"{target}/{name}", built[name], natural_key,
                                      key_col, run)
    date_members = m.dim_date.select("date_key", "txn_date")
    existing_dates = read_runs(spark, f"{target}/dim_date", exclude_run=run)
    if existing_dates is not None:
        date_members = date_members.join(existing_dates.select("txn_date"), "txn_date",
                                         "left_anti")
    write_run(date_members.select("date_key", "txn_date"), f"{target}/dim_date", run)
    dims["dim_date"] = spark.read.parquet(f"{target}/dim_date")

    fact = m.fact
    previous = read_runs(spark, f"{target}/fact_financial_transaction", exclude_run=run)
    fact = _key_lookup(fact, dims["dim_profit_center"], ["profit_center_code"],
                       "profit_center_key")
    fact = _key_lookup(fact, dims["dim_cost_center"], ["cost_center_code"], "cost_center_key")
    fact = _key_lookup(fact, dims["dim_gl_account"], ["gl_code"], "gl_account_key")
    fact = _key_lookup(fact, dims["dim_date"], ["txn_date"], "date_key")
    keys = ["profit_center_key", "cost_center_key", "gl_account_key", "date_key"]
    if previous is not None:
        fact = fact.join(previous.select(*keys), keys, "left_anti")
    write_run(fact.select(*keys, "amount", "src_file", "src_row"),
              f"{target}/fact_financial_transaction", run)
    return finance_table_counts(spark, target)


def finance_table_counts(spark: SparkSession, target: str) -> DataFrame:
    names = ["stg_transaction", "stg_gl_account", "stg_cost_center", "stg_profit_center",
             "dim_gl_account", "dim_cost_center", "dim_profit_center", "dim_date",
             "fact_financial_transaction"]
    counts = None
    for name in names:
        part = spark.read.parquet(f"{target}/{name}").agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def finance_fact_natural(spark: SparkSession, target: str) -> DataFrame:
    """The written fact with natural keys instead of surrogate keys."""
    fact = spark.read.parquet(f"{target}/fact_financial_transaction")
    for name, (key_col, natural_key) in {**FINANCE_DIMS,
                                         "dim_date": ("date_key", ["txn_date"])}.items():
        dim = spark.read.parquet(f"{target}/{name}").select(key_col, *natural_key)
        fact = fact.join(dim, key_col)
    return fact.select(*fin.GRAIN, "amount", "src_file", "src_row", F.col("run").cast("int"))


SALES_SMALL_TABLES = {name: (f"dim_{name}", key, nk) for name, (key, nk) in sal.SMALL_DIMS.items()}


def run_sales_load(spark: SparkSession, raw: DataFrame, product_members: DataFrame,
                   customer_members: DataFrame, target: str, run: int = 1) -> DataFrame:
    """Shop load of ``raw`` into ``target`` as run ``run``; returns the run's fact rows.

    Members of accepted lines are upserted into the six dimensions (given product and
    customer members are the initial rows). Fact rows of the run's lines replace any
    earlier attempt of the same run; skipped and rejected lines go to a quarantine table
    with their reason. An empty invoice-date dimension is created if absent.
    """
    clean = written(sal.clean_sales_lines(raw), "sales-lines")
    accepted = sal.accepted_lines(clean)
    product = upsert_dimension(
        spark, f"{target}/dim_product",
        accepted.select(*sal.PRODUCT_KEY).distinct(), sal.PRODUCT_KEY, "product_key", run,
        seed=product_members.select("product_key", *sal.PRODUCT_KEY))
    customer = upsert_dimension(
        spark, f"{target}/dim_customer",
        accepted.select(*sal.CUSTOMER_KEY).distinct(), sal.CUSTOMER_KEY, "customer_key", run,
        seed=customer_members.select("customer_key", *sal.CUSTOMER_KEY))
    fact = _key_lookup(accepted, product, sal.PRODUCT_KEY, "product_key")
    fact = _key_lookup(fact, customer, sal.CUSTOMER_KEY, "customer_key")
    for _, (table, key_col, natural_key) in SALES_SMALL_TABLES.items():
        dim = upsert_dimension(spark, f"{target}/{table}",
                               accepted.select(*natural_key).distinct(), natural_key,
                               key_col, run)
        fact = _key_lookup(fact, dim, natural_key, key_col)
    invoice_dates = f"{target}/dim_invoice_date"
    if read_runs(spark, invoice_dates) is None:
        spark.createDataFrame([], "invoice_date_key bigint, invoice_date date").write.mode(
            "overwrite").parquet(f"{invoice_dates}/run=0")
    keys = [key for _, key, _ in SALES_SMALL_TABLES.values()]
    fact_cols = sal.FACT_COLUMNS + keys
    write_run(fact.select(*fact_cols), f"{target}/fact_sales", run)
    write_run(clean.filter(F.col("status") != "accepted").select(
        "src_file", "src_row", "status", "reason"), f"{target}/quarantine", run)
    write_run(sal.load_counters(clean), f"{target}/run_counters", run)
    return spark.read.parquet(f"{target}/fact_sales/run={run}")
