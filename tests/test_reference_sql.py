"""Queries that SQL can state exactly, compared with that SQL run in DuckDB."""

import os

import duckdb
import pytest

from starloom.plans import ledger_jobs, report, shop_jobs

CASES = [
    (ledger_jobs.gl_hierarchy_paths, ledger_jobs.GL_HIERARCHY_PATHS_SQL),
    (ledger_jobs.profit_center_hierarchy_paths, ledger_jobs.PROFIT_CENTER_HIERARCHY_PATHS_SQL),
    (ledger_jobs.hierarchy_duplicate_codes, ledger_jobs.HIERARCHY_DUPLICATE_CODES_SQL),
    (shop_jobs.member_duplicates, shop_jobs.MEMBER_DUPLICATES_SQL),
    (shop_jobs.sales_duplicate_lines, shop_jobs.SALES_DUPLICATE_LINES_SQL),
    (report.report_selector_values_job, report.REPORT_SELECTOR_VALUES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{data_dir}/{name}'")
    expected = sorted(map(repr, con.execute(sql).fetchall()))
    got = sorted(map(repr, (tuple(r) for r in query(spark, data_dir).collect())))
    assert got == expected
