"""Date layouts of shop files with lines made up for the tests."""

import datetime as dt

from starloom.plans.date_layouts import dated_lines, take_in_mixed_files


def test_each_file_is_read_in_its_own_layout(spark, tmp_path):
    files = {
        "s/sales_20240305.csv": ["5/3/2024 9:15", "05/03/2024", " 04/03/2024 ", "25/02/2024", "31/02/2024", "2024-03-01", "N/A", None],
        "s/sales_20240306.csv": ["3/6/2024 9:15", "03/06/2024", "3/5/2024", "02/25/2024", "25/02/2024", "2024-03-01"],
        # No date of its own day: more of them are possible and not later if the month comes first.
        "s/sales_20240307.csv": ["2/14/2024", "1/8/2024"],
        "s/sales_20240404.csv": ["4/4/2024", "3/4/2024"],  # both readings fit alike
        "s/undated.csv": ["2/14/2024", "1/8/2024"],
    }
    lines = [(name, i, text, "kept") for name, texts in files.items() for i, text in enumerate(texts)]
    rows = spark.createDataFrame([*lines, lines[0]], "src_file string, src_row bigint, InvoiceDate string, other string")
    found = {}
    for row in dated_lines(rows).collect():
        found.setdefault((row.src_file, row.layout), {})[row.src_row] = row.invoice_date and (row.invoice_date.month, row.invoice_date.day)
    assert {key: [dates[i] for i in sorted(dates)] for key, dates in found.items()} == {
        ("s/sales_20240305.csv", "day_first"): [(3, 5), (3, 5), (3, 4), (2, 25), None, (3, 1), None, None],
        ("s/sales_20240306.csv", "month_first"): [(3, 6), (3, 6), (3, 5), (2, 25), None, (3, 1)],
        ("s/sales_20240307.csv", "month_first"): [(2, 14), (1, 8)],
        ("s/sales_20240404.csv", "day_first"): [(4, 4), (4, 3)],
        ("s/undated.csv", "day_first"): [None, (8, 1)]}
    counts = {row.src_file: tuple(row)[1:] for row in take_in_mixed_files(rows, str(tmp_path / "lines")).collect()}
    assert counts["s/sales_20240305.csv"] == ("day_first", 8, 5, dt.date(2024, 2, 25), dt.date(2024, 3, 5))
