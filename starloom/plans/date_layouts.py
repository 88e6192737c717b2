"""Shop files that write dates day-first or month-first: one layout is found for each file.

A date such as 03/04/2024 can be read both ways, but a daily file mostly holds sales of its own
day. One aggregate per file counts how many of its slash dates fall on the file's date under
either reading; the better one then holds for the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import file_date_from_path, na_to_null, parse_day_first, strip_edges
from starloom.functions.clean import MONTH_FIRST_FORMATS

SLASH_DATE = r"^\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?$"
DAY_FIRST, MONTH_FIRST = "day_first", "month_first"


def dated_lines(raw: DataFrame) -> DataFrame:
    """Each distinct line with ``invoice_date`` and ``layout``, as its file's layout gives them.

    The layout is month-first only if more slash dates then fall on the file's date or, if as
    many do, if more are possible and not after it. Files without a date in their name are
    day-first. Impossible dates are null, and dates without slashes are read as usual.
    """
    text = strip_edges(na_to_null("InvoiceDate"))
    slash = F.coalesce(text.rlike(SLASH_DATE), F.lit(False))
    lines = raw.dropDuplicates(["src_file", "src_row"]).select(
        "*", slash.alias("_slash"), parse_day_first(text).cast("date").alias("_day"),
        F.when(slash, parse_day_first(text, MONTH_FIRST_FORMATS).cast("date")).alias("_month"),
        file_date_from_path("src_file").alias("_file_date"))

    def fit(date: str):
        """How well one reading of a file's slash dates fits: on its day, then not after it."""
        count = lambda holds: F.count_if(F.coalesce(F.col("_slash") & holds, F.lit(False)))
        return F.struct(count(F.col(date) == F.col("_file_date")), count(F.col(date) <= F.col("_file_date")))

    layouts = lines.groupBy("src_file").agg(F.when(fit("_month") > fit("_day"), MONTH_FIRST).otherwise(DAY_FIRST).alias("layout"))
    date = F.when(F.col("_slash") & (F.col("layout") == MONTH_FIRST), F.col("_month")).otherwise(F.col("_day"))
    return lines.join(layouts, "src_file").select(*raw.columns, "layout", date.alias("invoice_date"))


def take_in_mixed_files(raw: DataFrame, target: str) -> DataFrame:
    """Write all lines with their dates to ``target``; returns what was found for each file."""
    dated_lines(raw).write.mode("overwrite").parquet(target)
    return raw.sparkSession.read.parquet(target).groupBy("src_file", "layout").agg(
        F.count("*").alias("lines"), F.count("invoice_date").alias("dated"),
        F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"))
