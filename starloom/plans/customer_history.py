"""Stored country history of customers, kept up to date load by load.

The store holds the history and the sightings behind it: one narrow row per accepted line.
A load adds the lines that are not stored yet and works out anew only the customers they
belong to. A late line may split, shift or remove versions of its customer; everybody else's
rows are taken over as they are. Sightings are kept in one part per load and never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.sequences import change_versions
from starloom.session import written
from starloom.sources.releases import ReleaseStore

HISTORY = "customer_country_history"
SIGHTINGS = "customer_sightings"
SIGHTING_COLUMNS = ["customer_id", "country", "invoice_date", "src_file", "src_row"]
_LINE = ["src_file", "src_row"]


def country_history(lines: DataFrame) -> DataFrame:
    """Country versions per customer from rows with ``SIGHTING_COLUMNS``.

    A version starts where the country differs from the line before. Customers without any
    country have one version with a null country from their first day on.
    """
    versions = change_versions(lines.filter(F.col("country").isNotNull()), "customer_id",
                               ["invoice_date", "src_file", "src_row"], "country", "invoice_date")
    unknown = (lines.groupBy("customer_id").agg(F.count("country").alias("n"), F.min("invoice_date").alias("valid_from"))
               .filter("n = 0").select("customer_id", F.lit(1).alias("version"), F.lit(None).cast("string").alias("country"),
                                       "valid_from", F.lit(None).cast("date").alias("valid_to")))
    history = versions.select(*unknown.columns).unionByName(unknown)
    return history.withColumn("is_current", F.col("valid_to").isNull())


def stored_sightings(store: ReleaseStore) -> DataFrame | None:
    tables = store.paths(store.newest()) if store.newest() else {}
    parts = [path for name, path in tables.items() if name.startswith(SIGHTINGS)]
    return store.spark.read.parquet(*parts) if parts else None


def merge_customer_lines(store: ReleaseStore, accepted: DataFrame) -> DataFrame:
    """Merge accepted lines into the stored history; returns the history after the load.

    Lines that an earlier load brought are skipped, so repeating a load releases nothing.
    """
    lines, before = accepted.select(*SIGHTING_COLUMNS), store.newest()
    known = stored_sightings(store)
    if known is not None:
        lines = lines.join(known.select(*_LINE), _LINE, "left_anti").select(*SIGHTING_COLUMNS)
    lines = written(lines, "new-sightings")
    if before and lines.isEmpty():
        return store.read(HISTORY)
    release = store.prepare()
    if known is None:
        history = country_history(lines)
    else:
        touched = lines.select("customer_id").distinct()
        again = known.unionByName(lines).join(touched, "customer_id", "left_semi")
        history = store.read(HISTORY).join(touched, "customer_id", "left_anti").unionByName(country_history(again))
        for name in store.paths(before):
            if name != HISTORY:
                release.keep(name)
    release.write(f"{SIGHTINGS}_{release.number:08d}", lines)
    result = release.write(HISTORY, history)
    release.publish()
    return result


def history_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mark each version of ``after``: ``same`` as before, an open one now ``closed``, or ``new``."""
    old = before.groupBy("customer_id", "country", "valid_from").agg(
        F.collect_set(F.coalesce(F.col("valid_to").cast("string"), F.lit(""))).alias("ends"))
    joined = after.join(old.withColumnsRenamed({name: f"old_{name}" for name in old.columns}), same_version(), "left")
    end = F.coalesce(F.col("valid_to").cast("string"), F.lit(""))
    change = (F.when(F.array_contains("old_ends", end), "same").when(F.array_contains("old_ends", ""), "closed")
              .otherwise("new"))
    return joined.select(*after.columns, change.alias("change"))


def same_version() -> Column:
    same = F.col("customer_id") == F.col("old_customer_id")
    for name in ("country", "valid_from"):
        same &= F.col(name).eqNullSafe(F.col(f"old_{name}"))
    return same
