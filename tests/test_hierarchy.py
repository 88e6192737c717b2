from pyspark.sql import functions as F

from starloom.operators import hierarchy
from starloom.operators.hierarchy import COST_TREE, GL_TREE, expand_tree, unreachable_nodes
from starloom.session import materialize


def brute_force_paths(rows, trim):
    """Every root-to-node path, walking parent links in plain Python."""
    key = (lambda v: v.strip(" ") if isinstance(v, str) else v) if trim else (lambda v: v)

    def is_root(parent):
        return parent is None or (trim and parent.strip(" ") == "")

    out = []

    def walk(row, names, types, visited, depth):
        code, name, ntype, _ = row
        names = names + [name]
        types = types + [ntype]
        npath = None if any(n is None for n in names) else " > ".join(names)
        tpath = None if any(t is None for t in types) else " > ".join(types)
        leaf = not any(r[3] == code for r in rows)
        out.append((code, depth, npath, tpath, leaf))
        for child in rows:
            if child[3] is not None and key(child[3]) == key(code) and key(child[0]) not in visited:
                walk(child, names, types, visited | {key(child[0])}, depth + 1)

    for r in rows:
        if is_root(r[3]):
            walk(r, [], [], {key(r[0])}, 1)
    return sorted(out, key=repr)


def test_gl_tree_matches_brute_force(spark):
    # Made-up account tree: root without children, depth 4, orphan, 2-node cycle,
    # NULL name, a name containing the separator and a duplicated code.
    rows = [(1, "Revenue", "Category", None), (11, "Sales", "Group", 1),
            (111, "Water", "Subgroup", 11), (1111, "Retail", "Account", 111),
            (2, "Empty", "Category", None), (3, None, "Category", None), (31, "X", "Group", 3),
            (40, "Orphan", "Account", 999), (50, "A", "Group", 51), (51, "B", "Group", 50),
            (12, "a > b", "Group", 1), (11, "Sales again", "Group", 12), (121, "C", "Account", 12)]
    nodes = spark.createDataFrame(rows, "gl_code long, gl_name string, node_type string, parent_gl_code long")
    got = expand_tree(nodes, GL_TREE).paths.select(
        "code", "depth", "name_path", "type_path", "is_leaf").collect()
    assert sorted([tuple(r) for r in got], key=repr) == brute_force_paths(rows, trim=False)


def test_cost_tree_trims_matching_but_not_leaf_test(spark):
    # Made-up cost centre tree: blank and space-only roots, a padded parent code.
    rows = [("D1", "Div 1", "Division", None), ("D2", "Div 2", "Division", "  "),
            ("D1-1", "Dept", "Department", " D1 "), ("D1-1-1", "CC", "Cost Centre", "D1-1"),
            ("D3", "Div 3", "Division", ""), ("X", "Cycle", "Cell", "Y"), ("Y", "Cycle", "Cell", "X")]
    nodes = spark.createDataFrame(rows, "node_code string, node_name string, level string, parent_code string")
    expanded = expand_tree(nodes, COST_TREE)
    got = expanded.paths.select("code", "depth", "name_path", "type_path", "is_leaf").collect()
    assert sorted([tuple(r) for r in got], key=repr) == brute_force_paths(rows, trim=True)
    # D1 has only a padded child reference, so the untrimmed leaf test calls it a leaf.
    assert {r["code"] for r in got if r["is_leaf"]} >= {"D1", "D2", "D3", "D1-1-1"}
    reasons = {r["code"]: r["reason"] for r in unreachable_nodes(
        nodes, COST_TREE, expanded.paths).collect()}
    assert reasons == {"X": "cycle", "Y": "cycle"}


def test_unreachable_reasons(spark):
    # Made-up tree with an orphan, a child below the orphan and a cycle.
    # Account 1 is a root and listed once more as its own parent.
    rows = [(1, "R", "Category", None), (1, "R", "Category", 1), (2, "O", "Group", 99), (3, "U", "Account", 2),
            (4, "C1", "Group", 5), (5, "C2", "Group", 4), (6, "D", "Account", 4)]
    nodes = spark.createDataFrame(rows, "gl_code long, gl_name string, node_type string, parent_gl_code long")
    reached = expand_tree(nodes, GL_TREE).paths
    got = {r["code"]: r["reason"] for r in unreachable_nodes(nodes, GL_TREE, reached).collect()}
    assert got == {"1": "cycle", "2": "missing_parent", "3": "below_unreachable", "4": "cycle",
                   "5": "cycle", "6": "below_unreachable"}
    assert reached.filter(F.col("code") == 1).count() == 1


def test_a_chain_of_a_thousand_accounts_takes_few_rounds(spark, monkeypatch):
    # Made-up chain 1 > 2 > ... > 1000 with a cycle of three accounts beside it.
    rows = [(i, f"n{i}", "Group", i - 1 if i > 1 else None) for i in range(1, 1001)]
    rows += [(2001, "x", "Group", 2003), (2002, "y", "Group", 2001), (2003, "z", "Group", 2002)]
    nodes = spark.createDataFrame(rows, "gl_code long, gl_name string, node_type string, parent_gl_code long")
    rounds = []
    monkeypatch.setattr(hierarchy, "materialize", lambda df: rounds.append(1) or materialize(df))
    got = {r["code"]: r for r in expand_tree(nodes, GL_TREE).paths.collect()}
    assert len(rounds) <= 12
    assert len(got) == 1000
    for code in (1, 2, 3, 511, 512, 513, 1000):
        assert got[code]["depth"] == code
        assert got[code]["name_path"] == " > ".join(f"n{i}" for i in range(1, code + 1))
        assert got[code]["code_path"] == [str(i) for i in range(1, code + 1)]
        assert got[code]["is_leaf"] == (code == 1000)


def test_an_empty_tree_has_no_paths(spark):
    nodes = spark.createDataFrame([], "gl_code long, gl_name string, node_type string, parent_gl_code long")
    assert expand_tree(nodes, GL_TREE).paths.collect() == []
