import glob

from starloom.plans.shop_jobs import reload_raw_lines_csv
from starloom.sources import SALES_SOURCE_COLUMNS, write_csv_per_group


def test_each_file_holds_its_lines_once_and_in_order(spark, tmp_path):
    """Lines delivered twice, spread over several input partitions and out of order."""
    numbers = [7, 3, 5, 1, 3, 7, 2]
    rows = [(name, row, *[f"{column} {row}" for column in SALES_SOURCE_COLUMNS])
            for row in numbers for name in ("a/day 1.csv", "b/day 2.csv")]
    lines = spark.createDataFrame(rows, ["source_file", "src_row", *SALES_SOURCE_COLUMNS]).repartition(5)
    write_csv_per_group(lines, str(tmp_path / "out"), "source_file", ["src_row", *SALES_SOURCE_COLUMNS],
                        sort_cols=["src_row"], unique_cols=["src_row"])
    files = glob.glob(str(tmp_path / "out" / "*" / "*.csv"))
    assert len(files) == 2
    for name in files:
        with open(name) as file:
            assert [line.split(",")[0] for line in file][1:] == ["1", "2", "3", "5", "7"]
    back = reload_raw_lines_csv(spark, str(tmp_path / "out")).collect()
    assert sorted(tuple(row) for row in back) == sorted(set(rows))
