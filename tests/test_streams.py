import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

from pyspark.sql import types as T

from starloom.sources import SALES_SOURCE_COLUMNS
from starloom.streaming.feeds import daily_revenue_stream, watermarked_revenue_stream

SCHEMA = T.StructType([T.StructField("src_file", T.StringType()),
                       T.StructField("src_row", T.LongType())]
                      + [T.StructField(c, T.StringType()) for c in SALES_SOURCE_COLUMNS])


def line(file_day, row, invoice_day, quantity="2", price="3.50", country="New Zealand"):
    """A made-up shop line of a daily file, valid in every required column."""
    values = {"InvoiceNo": f"5{row:05d}", "StockCode": "10001", "Description": "Mug",
              "Quantity": quantity, "InvoiceDate": invoice_day.strftime("%d/%m/%Y 10:00"),
              "UnitPrice": price, "CustomerID": "12345", "Country": country, "Discount": "0.1",
              "PaymentMethod": "paypal", "ShippingCost": "1.00", "Category": "Kitchen",
              "SalesChannel": "Online", "ReturnStatus": "Not Returned",
              "ShipmentProvider": "Parcelway", "WarehouseLocation": "Auckland",
              "OrderPriority": "Low"}
    src = f"store000/online_sales_{file_day:%Y%m%d}.csv"
    return (src, row, *[values[c] for c in SALES_SOURCE_COLUMNS])


class Landing:
    """A landing folder that receives one Parquet file per delivery, oldest first."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.n = spark, folder, 0

    def deliver(self, rows):
        path = os.path.join(self.folder, f"delivery={self.n:04d}")
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        stamp = time.time() - 600 + self.n
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))
        self.n += 1


def day(month, d):
    return dt.date(2024, month, d)


def test_watermark_counts_late_lines_and_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = Landing(spark, os.path.join(work, "landing"))
    first = [line(day(1, 1), 1, day(1, 1)), line(day(1, 1), 2, day(1, 1))]
    second = [line(day(1, 2), 1, day(2, 15))]
    landing.deliver(first)
    landing.deliver(second)

    def run():
        return watermarked_revenue_stream(spark, landing.folder, SCHEMA,
                                          os.path.join(work, "state"), delay_days=30,
                                          max_files_per_batch=1)

    run()
    # After a stop: the second file arrives again, then a file with one late line.
    landing.deliver(second)
    landing.deliver([line(day(1, 3), 1, day(1, 10)), line(day(1, 3), 2, day(1, 20))])
    got = {(r["invoice_date"], r["country"]): (r["lines"], r["net"], r["late_lines"])
           for r in run().collect()}
    net = Decimal("6.30")  # 2 x 3.50 x (1 - 0.1)
    assert got == {(day(1, 1), "New Zealand"): (2, net * 2, 0),
                   (day(2, 15), "New Zealand"): (1, net, 0),
                   (day(1, 10), "New Zealand"): (0, Decimal("0.00"), 1),
                   (day(1, 20), "New Zealand"): (1, net, 0)}
    closed = spark.read.parquet(os.path.join(work, "state", "closed")).collect()
    # 1 Jan closed once the watermark reached 16 Jan; 10 Jan only ever had a late line,
    # and 20 Jan and 15 Feb are still open.
    assert sorted(r["invoice_date"] for r in closed) == [day(1, 1)]


def test_daily_revenue_keeps_late_lines_and_ignores_redelivery(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = Landing(spark, os.path.join(work, "landing"))
    landing.deliver([line(day(3, 1), 1, day(3, 1), country=None)])
    landing.deliver([line(day(3, 2), 1, day(1, 5), quantity="", price="2.00")])
    landing.deliver([line(day(3, 1), 1, day(3, 1), country=None)])
    got = {(r["invoice_date"], r["country"]): (r["lines"], r["net"]) for r in
           daily_revenue_stream(spark, landing.folder, SCHEMA, os.path.join(work, "state"),
                                max_files_per_batch=1).collect()}
    assert got == {(day(3, 1), None): (1, Decimal("6.30")),
                   (day(1, 5), "New Zealand"): (1, Decimal("0.00"))}
