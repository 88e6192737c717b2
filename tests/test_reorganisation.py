"""Ledger loads before and after a branch of the trees closes, on rows made up for the tests."""

from starloom.plans.reorganisation import member_use, merge_ledger_load, stored_facts
from starloom.sources.releases import ReleaseStore

RAW = ("src_file string, src_row bigint, date string, profit_center_code string, cost_center_code string, "
       "gl_account_code string, amount string, currency string, region string, city string, service_line string")
TREE = "node_code string, node_name string, level string, parent_code string"
ACCOUNTS = [(4000, "Revenue", "Category", None), (4100, "Grants", "Account", 4000), (7000, "Events", "Category", None),
            (7100, "Fairs", "Account", 7000)]
COST = [("C0", "Division", "Division", None), ("C1", "Depot", "Unit", "C0"), ("C2", "Yard", "Unit", "C0")]
PROFIT = [("P1", "Harbour", "Site", None)]


def test_members_that_leave_keep_their_facts_and_take_no_new_ones(spark, tmp_path):
    line = lambda row, account, day, cost="C1": ("day.csv", row, f"{day:02}/01/2024", "P1", cost, account, "5", "NZD", "NZ", "Auckland", "Gas")
    lines = lambda *rows: spark.createDataFrame(rows, RAW)
    trees = lambda accounts, cost: (spark.createDataFrame(accounts, "gl_code bigint, gl_name string, node_type string, parent_gl_code bigint"),
                                    spark.createDataFrame(cost, TREE), spark.createDataFrame(PROFIT, TREE))
    store = ReleaseStore(spark, str(tmp_path / "ledger"))
    use = lambda: {tuple(row) for row in member_use(store).collect()}
    keys = lambda: {row.gl_code: row.gl_account_key for row in store.read("dim_gl_account").collect()}

    merge_ledger_load(store, lines(line(1, "7100", 1), line(2, "4100", 1), line(3, "7100", 2, "C2")), *trees(ACCOUNTS, COST))
    first = keys()
    closed = trees([row for row in ACCOUNTS if row[0] != 7000] + [(4050, "Gifts", "Account", 4000)], COST[:2])
    later = lines(line(4, "7100", 3), line(5, "4100", 1), line(6, "4100", 3), line(7, "4050", 3), line(8, "4100", 4, "C2"))
    merge_ledger_load(store, later, *closed)
    expected = {("gl_account", "7100", False, 2, 0), ("gl_account", "4100", True, 1, 1), ("gl_account", "4050", True, 0, 1),
                ("cost_center", "C1", True, 2, 2), ("cost_center", "C2", False, 1, 0), ("profit_center", "P1", True, 3, 2)}
    assert use() == expected
    assert keys() == {**first, 4050: 3}

    merge_ledger_load(store, later, *closed)  # repeating a load changes nothing
    assert use() == expected and keys() == {**first, 4050: 3}
    merge_ledger_load(store, later, *trees(ACCOUNTS, COST))  # the branches open again
    assert ("gl_account", "7100", True, 2, 1) in use() and stored_facts(store).count() == 7
