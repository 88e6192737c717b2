import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans import return_risk, shop_jobs
from starloom.sources import SALES_SOURCE_COLUMNS

RAW_SCHEMA = T.StructType([T.StructField("src_file", T.StringType()),
                           T.StructField("src_row", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in SALES_SOURCE_COLUMNS])


def test_csv_export_reload_is_lossless(spark):
    # Made-up raw cells with the awkward text a CSV writer must keep intact.
    odd = ['a,b', 'say "hi"', "two\nlines", "tab\there", "  padded  ", "Crème brûlée",
           "x" * 5000, "", None, 'end"', "\r\nwindows", ",", '"']
    rng = random.Random(3)
    rows = []
    for f in range(3):
        for r in range(40):
            cells = [rng.choice(odd) for _ in SALES_SOURCE_COLUMNS]
            rows.append((f"store00{f}/online_sales_2024010{f + 1}.csv", r, *cells))
    rows.append(rows[0])  # the same line delivered twice
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "export")
    shop_jobs.export_raw_lines_csv(raw, folder)
    back = shop_jobs.reload_raw_lines_csv(spark, folder)

    def norm(df):
        return [tuple(None if v == "" else v for v in r)
                for r in df.orderBy("src_file", "src_row").collect()]

    expected = raw.dropDuplicates(["src_file", "src_row"]).select(*back.columns)
    assert norm(back) == norm(expected)
    csv_files = [n for _, _, names in os.walk(folder) for n in names if n.endswith(".csv")]
    assert len(csv_files) == 3


def test_return_model_ranks_held_out_lines(spark):
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        category = rng.choice(["Apparel", "Kitchen", "Toys"])
        cancelled = rng.random() < 0.1
        price = round(rng.uniform(1, 200), 2)
        risk = {"Apparel": 0.25, "Kitchen": 0.05, "Toys": 0.1}[category]
        risk = min(0.9, risk + (0.4 if cancelled else 0) + price / 2000)
        returned = rng.random() < risk
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 365)
        rows.append(("f.csv", i, day, "Returned" if returned else "Not Returned", category,
                     rng.choice(["Parcelway", "SwiftShip"]), rng.choice(["Online", "In-store"]),
                     Decimal(str(price)), -1 if cancelled else rng.randint(1, 9),
                     ("C" if cancelled else "") + str(50000 + i)))
    schema = ("src_file string, src_row long, invoice_date date, return_status string, "
              "category string, shipment_provider string, sales_channel string, "
              "unit_price decimal(18,2), quantity int, invoice_no string")
    feats = return_risk.features(spark.createDataFrame(rows, schema))
    start = F.lit(return_risk.SCORING_START)
    model = return_risk.fit_return_model(feats.filter(F.col("invoice_date") < start))
    scored = return_risk.score_returns(model, feats.filter(F.col("invoice_date") >= start))
    labelled = scored.withColumn("label", F.col("returned").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_returned").evaluate(labelled)
    mean_p, rate = labelled.agg(F.avg("p_returned"), F.avg("label")).first()
    assert auc > 0.7
    assert abs(mean_p - rate) < 0.03
    assert labelled.filter((F.col("p_returned") < 0) | (F.col("p_returned") > 1)).count() == 0
