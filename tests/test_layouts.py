"""Price-list layouts on small hand-built sheets."""

from decimal import Decimal


from builders import price_files, sheet_rows
from facetflow.operators import layouts

TITLE = {1: ["Прайс"], 2: ["Цвет", "Размер", "Упак", "Цена", "Приход", "Расход", "Остаток", "Код"]}


def test_faceted_fill_down_and_tags(spark):
    files = price_files(spark, [(1, "12cut_hot.xlsx")])
    body = dict(TITLE)
    body.update(
        {
            3: ["Amber ", "SS7", 720, 88, 310, 45, 265, "071"],
            4: [None, "SS9", 720, 91, 200, 19, 181, None],
            5: ["Amber AB тёплый ", "SS7", 720, 64, 30, 21, 9, "071+"],
            6: ["Section title"],
        }
    )
    rows = sheet_rows(spark, 1, "12cut_hot.xlsx", [("Лист1", body)])
    # A re-delivered copy of row 4 must not produce a second product.
    rows = rows.unionByName(rows.filter("source_row = 4"))
    out = layouts.extract_faceted(files, rows).orderBy("source_row").collect()
    assert [r.source_row for r in out] == [3, 4, 5]
    assert [r.color for r in out] == ["Amber", "Amber", "Amber AB тёплый"]
    assert [r.color_code for r in out] == ["071", "071", "071+"]
    assert {(r.cut, r.fixation, r.parser_name) for r in out} == {("12cut", "hot", "cut")}
    assert out[1].quantity == Decimal("181")


def test_faceted_mix_tail_columns(spark):
    files = price_files(spark, [(2, "12cut_non.xlsx")])
    body = {
        3: ["Amber", "SS12", 1, 77, 0, 0, 41, "A-12/071", "071"],
        4: [None, "mix", 1, 59, 0, 0, 23, "MIX071", "A-mix/071"],
    }
    rows = sheet_rows(spark, 2, "12cut_non.xlsx", [("s", body)])
    out = layouts.extract_faceted(files, rows).orderBy("source_row").collect()
    assert [(r.sku, r.color_code) for r in out] == [
        ("A-12/071", "071"),
        ("A-mix/071", "MIX071"),
    ]


def test_faceted_additive_formulas(spark):
    files = price_files(spark, [(3, "16cut_hot.xlsx")])
    body = {
        3: ["Jet", "SS6", 1, "=7+3", 10, 4, "=E3-F3", "5"],
        4: ["Jet", "SS8", 1, "=5--3", 10, 4, "=E4-F4", "5"],
        5: ["Jet", "SS10", 1, "=5*180", 10, 4, "=E5-F5", "5"],
        6: ["Jet", "SS12", 1, 7, 10, 4, "=G6+1", "5"],
    }
    rows = sheet_rows(spark, 3, "16cut_hot.xlsx", [("s", body)])
    out = {r.source_row: r for r in layouts.extract_faceted(files, rows).collect()}
    assert out[3].price == Decimal("10") and out[3].quantity == Decimal("6")
    assert out[4].price == Decimal("2")
    # Multiplication is outside the dialect, and a self-reference is a cycle:
    # both leave a value NULL, which drops the row.
    assert 5 not in out
    assert 6 not in out


def test_sewon_rows_formulas_and_carry(spark):
    files = price_files(spark, [(4, "K9.xlsx")])
    body = {
        3: ["OPAL", "Leaf", "9*14", 17, 24, 350, None, 350],
        4: [None, None, "11*16", 19, 24, 270, None, 270],
        5: [None, "Shield", "5*11", 23, 48, 130, None, 130],
        6: [None, None, None, 9, 12, 100, None, 100],
        7: ["SMOKE GREY ", "DISC 31", "14MM", "=ROUND(31.4*2,0)", 20, "=6*35", None, "=F7-G7"],
        8: ["X", "Y", "8x8", 1, 1, 1, None, 1],
    }
    rows = sheet_rows(spark, 4, "K9.xlsx", [("s", body)])
    out = {r.source_row: r for r in layouts.extract_sewon(files, rows).collect()}
    assert sorted(out) == [3, 4, 5, 7]
    assert (out[4].color, out[4].shape, out[4].size) == ("OPAL", "Leaf", "11x16")
    assert (out[5].shape, out[5].fixation, out[5].cut) == ("Shield", "sew", None)
    assert out[7].color == "SMOKE GREY "
    assert out[7].price == Decimal("63") and out[7].quantity == Decimal("210")


def test_failed_and_unrouted_files_yield_nothing(spark):
    files = price_files(spark, [(5, "12cut_hot.xlsx", "bad zip"), (6, "notes.xlsx")])
    body = {3: ["Amber", "SS7", 1, 1, 1, 1, 1, "071"]}
    rows = sheet_rows(spark, 5, "12cut_hot.xlsx", [("s", body)]).unionByName(
        sheet_rows(spark, 6, "notes.xlsx", [("s", body)])
    )
    assert layouts.extract_products(files, rows).count() == 0


def test_fill_down_ignores_physical_order(spark):
    df = spark.createDataFrame(
        [(1, 0, r, v) for r, v in [(5, None), (1, "a"), (3, None), (2, None), (4, "b")]],
        "file_id long, sheet_index int, source_row int, v string",
    ).repartition(3)
    out = layouts.fill_down(df, {"color": "v"}).orderBy("source_row").select("color").collect()
    assert [r.color for r in out] == ["a", "a", "a", "b", "b"]


def test_long_sheets_are_filled_down_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(layouts, "BLOCK_ROWS", 4)
    prices = [1, 9, 0, 0, 5]
    # Nothing in the third block (rows 8 to 11) has a color; another sheet begins without one.
    body = {r: [{3: "Amber", 5: "Rose"}.get(r), "SS7", *prices, {3: "071"}.get(r)] for r in range(3, 15)}
    rows = sheet_rows(spark, 1, "12cut_hot.xlsx", [("long", body), ("other", {9: [None, "SS7", *prices, "1"], 13: ["Sky", "SS7", *prices, None]})])
    rows = rows.unionByName(rows.filter("source_row in (7, 8)"))
    out = layouts.extract_faceted(price_files(spark, [(1, "12cut_hot.xlsx")]), rows).orderBy("sheet_index", "source_row").collect()
    assert [(r.sheet_index, r.source_row, r.color, r.color_code) for r in out] == [
        *[(0, r, "Amber" if r < 5 else "Rose", "071") for r in range(3, 15)],
        (1, 13, "Sky", "1"),
    ]


def test_formulas_are_parsed_once_for_each_row(spark):
    rows = sheet_rows(spark, 1, "12cut_hot.xlsx", [("s", {3: ["Amber", "SS7", 1, "=E3+1", 5, 2, "=E3 - F3", "1"], 4: [None, "SS9", 1, 2, "=F4", 2, "=E4-F4", "1"]})])
    kept = layouts.filter_faceted_rows(layouts.routed_rows(rows))
    assert [(r.price, r.quantity) for r in kept.orderBy("source_row").collect()] == [(6, 3), (2, 0)]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    # One parser for the price, one for the quantity.
    assert plan.count("regexp_extract_all") == 2


def test_formulas_are_evaluated_in_a_projection_that_spark_compiles(spark):
    rows = sheet_rows(
        spark,
        1,
        "12cut_hot.xlsx",
        [("s", {3: ["Amber", "SS7", "7 ", " 5", 5, 2, "=E3-F3", "1"], 4: [None, "SS9", 1, "=d4", 9, "=E4-F9", "= e4+G9", "1"], 5: [None, "SS9", 1, "3 ", 9, 2, "=E5-F5\n", "1"]})],
    )
    kept = layouts.filter_faceted_rows(layouts.routed_rows(rows))
    assert [(r.source_row, r.price, r.quantity) for r in kept.orderBy("source_row").collect()] == [(3, 5, 3), (5, 3, 7)]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Generate" in line and "regexp" in line]
