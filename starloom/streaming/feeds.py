"""Restartable loads of daily files as they land, with Structured Streaming.

``run_file_stream`` reads a landing folder as a file stream (new files only, progress in
the query's checkpoint) and hands each micro-batch to a function. The batch functions
here are idempotent: a batch writes only its own ``batch=<id>`` partition, so a batch
replayed after a stop overwrites what its first attempt wrote. Files delivered again
are recognised by their ``src_file`` in a small processed-files table and add nothing.

- ``ledger_fact_stream``: each batch reduces its eligible ledger lines to one candidate
  per grain; the fact is first-wins over all candidates, so a later file holding an
  earlier-winning line still wins.
- ``daily_revenue_stream``: each batch adds exact line nets per (invoice_date, country);
  late lines update their day, nothing is dropped for lateness.
- ``sales_fact_stream``: each batch is one shop star load run; member keys are stable
  across batches and every line is loaded, late or not.
- ``watermarked_revenue_stream``: the same sums behind an event-time watermark; days
  are closed (appended once, final) as the watermark passes them, and lines arriving
  behind the watermark are counted apart instead of changing a closed day.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import file_date_from_path
from starloom.operators.keys import first_wins
from starloom.plans import finance as fin
from starloom.plans import sales as sal
from starloom.session import materialize


def run_file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                    checkpoint_dir: str, process_batch: Callable[[DataFrame, int], None],
                    max_files_per_batch: int = 50) -> None:
    """Process every file now in ``landing_dir`` not processed before, then stop."""
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_batch)
              .parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(process_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _has_batches(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds at least one ``batch=<id>`` folder."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(
        st.getPath().getName().startswith("batch=") for st in fs.listStatus(folder))


def _new_deliveries(spark: SparkSession, batch: DataFrame, work_dir: str,
                    batch_id: int) -> DataFrame:
    """Rows of files not seen in earlier batches; records this batch's files."""
    files_path = f"{work_dir}/processed_files"
    batch_files = batch.select("src_file").distinct()
    if _has_batches(spark, files_path):
        seen = spark.read.parquet(files_path).filter(F.col("batch") < batch_id)
        fresh = batch.join(seen.select("src_file").distinct(), "src_file", "left_anti")
    else:
        fresh = batch
    batch_files.write.mode("overwrite").parquet(f"{files_path}/batch={batch_id}")
    return fresh


def ledger_fact_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                       dims: fin.FinanceDims, work_dir: str,
                       max_files_per_batch: int = 50) -> DataFrame:
    """Stream ledger files into fact candidates; returns the fact over all batches."""
    candidates = f"{work_dir}/candidates"
    # Built once here, not again from all staged lines in every micro-batch.
    dims = replace(dims, gl=materialize(dims.gl), cost=materialize(dims.cost), profit=materialize(dims.profit))

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_deliveries(spark, batch, work_dir, batch_id)
        classified = fin.classify_lines(fin.stage_transactions(fresh), dims)
        fin.finance_fact_rows(classified).write.mode("overwrite").parquet(
            f"{candidates}/batch={batch_id}")

    run_file_stream(spark, landing_dir, schema, f"{work_dir}/checkpoint", process,
                    max_files_per_batch)
    fact = first_wins(spark.read.parquet(candidates), fin.GRAIN, ["src_file", "src_row"])
    return fact.select(*fin.GRAIN, "amount", "src_file", "src_row")


def daily_revenue_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                         work_dir: str, max_files_per_batch: int = 50) -> DataFrame:
    """Stream shop files into per-day partial sums; returns lines and net per day/country."""
    partials = f"{work_dir}/partials"

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_deliveries(spark, batch, work_dir, batch_id)
        accepted = sal.accepted_lines(sal.clean_sales_lines(fresh))
        (accepted.groupBy("invoice_date", "country")
         .agg(F.count(F.lit(1)).alias("lines"), F.sum(sal.line_net()).alias("exact_net"))
         .write.mode("overwrite").parquet(f"{partials}/batch={batch_id}"))

    run_file_stream(spark, landing_dir, schema, f"{work_dir}/checkpoint", process,
                    max_files_per_batch)
    return (spark.read.parquet(partials).groupBy("invoice_date", "country")
            .agg(F.sum("lines").alias("lines"), sal.money_sum(F.col("exact_net")).alias("net")))


def _watermarks(file_maxima: DataFrame, delay_days: int) -> DataFrame:
    """Per file date: the watermark in force when its batch starts.

    That is the largest invoice date of all earlier file dates minus the delay, NULL for
    the first. One row per file date, so this stays small however many lines arrive.
    """
    per_date = file_maxima.groupBy("file_date").agg(F.max("max_invoice_date").alias("m"))
    earlier = Window.orderBy("file_date").rowsBetween(Window.unboundedPreceding, -1)
    return per_date.select("file_date", F.date_sub(F.max("m").over(earlier), delay_days)
                           .alias("watermark"))


def watermarked_revenue_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                               work_dir: str, delay_days: int = 30,
                               max_files_per_batch: int = 50) -> DataFrame:
    """Daily net per (invoice_date, country) behind a watermark of ``delay_days``.

    Files are taken in arrival order, each file date a logical batch. A line is late when
    its invoice date is before the watermark in force when its file date starts: the
    largest invoice date of earlier file dates minus the delay. Late lines are left out
    of lines and net and counted in late_lines. After each micro-batch the days the new
    watermark has passed are appended to ``<work_dir>/closed`` as final. Returns the
    result over everything processed: invoice_date, country, lines, net, late_lines.
    """
    state, partials, closed = (f"{work_dir}/file_maxima", f"{work_dir}/partials",
                               f"{work_dir}/closed")

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_deliveries(spark, batch, work_dir, batch_id)
        accepted = (sal.accepted_lines(sal.clean_sales_lines(fresh))
                    .withColumn("file_date", file_date_from_path("src_file")).persist())
        maxima = accepted.groupBy("file_date").agg(
            F.max("invoice_date").alias("max_invoice_date"))
        maxima.write.mode("overwrite").parquet(f"{state}/batch={batch_id}")
        everything = spark.read.parquet(state).filter(F.col("batch") <= batch_id)
        marks = _watermarks(everything, delay_days)
        late = F.coalesce(F.col("invoice_date") < F.col("watermark"), F.lit(False))
        (accepted.join(F.broadcast(marks), "file_date", "left")
         .groupBy("invoice_date", "country")
         .agg(F.count_if(~late).alias("lines"),
              F.sum(F.when(~late, sal.line_net())).alias("exact_net"),
              F.count_if(late).alias("late_lines"))
         .write.mode("overwrite").parquet(f"{partials}/batch={batch_id}"))
        accepted.unpersist()
        old_mark, new_mark = everything.agg(
            F.max(F.when(F.col("batch") < batch_id, F.col("max_invoice_date"))),
            F.max("max_invoice_date")).first()
        if new_mark is None:
            return
        passed = F.col("invoice_date") < F.date_sub(F.lit(new_mark), delay_days)
        if old_mark is not None:
            passed = passed & (F.col("invoice_date") >= F.date_sub(F.lit(old_mark), delay_days))
        (_revenue(spark.read.parquet(partials).filter(F.col("batch") <= batch_id))
         .filter(passed).write.mode("overwrite").parquet(f"{closed}/batch={batch_id}"))

    run_file_stream(spark, landing_dir, schema, f"{work_dir}/checkpoint", process,
                    max_files_per_batch)
    return _revenue(spark.read.parquet(partials))


def _revenue(partials: DataFrame) -> DataFrame:
    return partials.groupBy("invoice_date", "country").agg(
        F.sum("lines").alias("lines"), sal.money_sum(F.col("exact_net")).alias("net"),
        F.sum("late_lines").alias("late_lines"))


def sales_fact_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                      product_members: DataFrame, customer_members: DataFrame,
                      target: str, work_dir: str, max_files_per_batch: int = 50) -> DataFrame:
    """Stream shop files into the star at ``target``; returns the fact over all batches.

    Each micro-batch is one load run (run = batch id + 1): members of its accepted lines
    are added to the dimensions with keys above all earlier ones, so a member's key never
    changes, its fact rows go to the run's own partition and skipped or rejected lines to
    the run's quarantine partition. A replayed batch overwrites only its own run.
    """
    from starloom.plans import warehouse as wh

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_deliveries(spark, batch, work_dir, batch_id)
        wh.run_sales_load(spark, fresh.select(*schema.fieldNames()), product_members,
                          customer_members, target, run=batch_id + 1)

    run_file_stream(spark, landing_dir, schema, f"{work_dir}/checkpoint", process,
                    max_files_per_batch)
    return spark.read.parquet(f"{target}/fact_sales").select(*sal.FACT_COLUMNS)
