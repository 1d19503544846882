"""Audit of exported catalogs against a plain-Python count over built rows."""

from facetflow.operators import audit
from facetflow.sources.tables import SCHEMAS


def cells(*values):
    out = []
    for v in values:
        if v is None:
            out.append(None)
        elif isinstance(v, tuple):
            out.append(v)
        elif isinstance(v, (int, float)):
            out.append(("number", str(v), None))
        else:
            out.append(("text", v, None))
    return out


def test_profile_counts(spark):
    # Made-up exported rows with hand edits: blanks, text '-5', formulas.
    rows = [
        ("a.xlsx", 1, cells("Артикул", "Наименование", "Цена", "Количество", "Категория")),
        ("a.xlsx", 2, cells("SKU1", "Name", 10, 5, "Cat ", None, None, "Drop", "Hot", "12cut")),
        ("a.xlsx", 3, cells(" SKU1", "", -3, ("formula", "=B2", None), "Cat")),
        ("a.xlsx", 4, cells("  ", None, "-5", "=x", "Other")),
        ("a.xlsx", 5, cells(" ", " ")),
        ("a.xlsx", 6, cells("sku1", "N", 1, -2, None)),
        ("b.xlsx", 1, cells("Артикул")),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["catalog_sheet"])
    got = {r.export_file: r.asDict() for r in audit.audit_catalog(df).collect()}
    a = got["a.xlsx"]
    assert a["rows"] == 4
    assert a["empty_sku"] == 1 and a["empty_name"] == 2 and a["empty_price"] == 0
    assert a["negative_price"] == 1 and a["negative_quantity"] == 1
    assert a["formula_quantity"] == 2
    assert a["duplicate_sku"] == 1
    assert a["empty_shape"] == 3 and a["empty_cut"] == 3
    assert got["b.xlsx"]["rows"] == 0 and got["b.xlsx"]["duplicate_sku"] == 0
    cats = {(r.export_file, r.category): r.rows for r in audit.category_counts(df).collect()}
    assert cats == {("a.xlsx", "Cat"): 2, ("a.xlsx", "Other"): 1}
    dups = {(r.sku, tuple(r.rows), r.surplus) for r in audit.duplicate_keys(df).collect()}
    assert dups == {("SKU1", (2, 3), 1)}
    problems = {(r.source_row, r.problem) for r in audit.problem_rows(df).collect()}
    assert problems == {(4, "empty_sku")}


def test_merge_is_idempotent_and_latest_wins(spark):
    rows = [
        ("a.xlsx", 2, cells("S1", "Old", 10, 1)),
        ("b.xlsx", 2, cells("S1", "New", 12, 2)),
        ("b.xlsx", 3, cells("S2", "Two", "n/a", 3)),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["catalog_sheet"])
    first = audit.merge_catalog_exports(df)
    again = audit.merge_catalog_exports(df, first)
    as_set = lambda d: {tuple(r) for r in d.collect()}
    assert as_set(first) == as_set(again)
    byk = {r.sku: r for r in first.collect()}
    assert byk["S1"].name == "New" and byk["S1"].export_file == "b.xlsx"
    assert byk["S2"].price is None
