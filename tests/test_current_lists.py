"""Drafts, stable codes, recovered lists, stock checks, offer periods and the stock feed, on small built tables."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import color_book, price_files, sheet_rows
from facetflow.operators import audit, layouts, price_lists
from facetflow.operators.common import written_stage
from facetflow.plans import jobs, pipeline, queries
from facetflow.plans.pipeline import PriceListRun
from facetflow.sources.tables import SCHEMAS

FACETED = {
    3: ["Rose", "SS6", 1, 10.5, 5, 1, "=E3-F3", None],  # in the dictionary
    4: ["Rose AB", "SS6", 1, 9, 5, 1, 4, None],  # new, its base is known
    5: ["Topaz", "SS8", 1, 9, 7, " ", 5, None],  # new; two more were received than are there
    6: ["Opal", "SS8", 1, 9, 5, "n/a", 1, "077"],  # own code; what was sold is no number
}
SEWON = {3: ["Moon", "Drop", "8*8", 12, 1, "=2*5", 4, 7, None], 4: [None, None, "9*9", 12, 1, None, 4, 7, None]}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lists"))
    files = [(1, "12cut_hot.xlsx"), (2, "K9.xlsx"), (3, "stones.xlsx"), (4, "beads.xlsx"), (5, "broken.xlsx")]
    price_files(spark, files).write.parquet(f"{folder}/price_files.parquet")
    failing = {3: ["Moon", "Drop", "8*8", "=1/0", 1, 9, 4, 7, None]}
    for file, name, body in ((1, files[0][1], FACETED), (2, files[1][1], SEWON), (3, files[2][1], FACETED), (4, files[3][1], SEWON), (5, files[4][1], failing)):
        rows = sheet_rows(spark, file, name, [("A", body)])
        rows.union(rows.limit(1)).write.mode("append").parquet(f"{folder}/sheet_rows.parquet")
    head = ["Артикул WB и Ozon", "Грани", "Цвет", "Размер", "Тип", "Артикул цвета"]
    book = {1: head, 2: ["12cut/ROSE/SS6/Hot/8", "12cut", "Rose", "SS6", "Hot", "008"], 3: ["gone", "12cut", "Ruby", "SS6", "Hot", "009"]}
    color_book(spark, 0, [("Colors", book)]).write.parquet(f"{folder}/color_book.parquet")
    spark.createDataFrame([("Nothing", "16cut.xlsx")], "source_sheet string, target_file string").write.parquet(f"{folder}/sheet_titles.parquet")
    return folder


def by_row(df):
    return {(r["file_id"], r["source_row"]): r for r in df.collect()}


def test_draft_gives_no_codes(spark, landing):
    got = by_row(queries.draft_catalog(spark, landing))
    assert {k: (r["color"], r["sku"], r["pending"]) for k, r in got.items()} == {
        (1, 3): ("008", "12cut/Rose/SS6/Hot/008", False),
        (1, 4): ("Rose AB", None, True),
        (1, 5): ("Topaz", None, True),
        (1, 6): ("077", "12cut/Opal/SS8/Hot/077", False),
        (2, 3): ("Moon", None, True),
        (2, 4): ("Moon", None, True),
    }
    assert sorted(r["catalog_row"] for r in got.values()) == list(range(2, 8))


def test_new_codes_survive_the_next_run(spark, landing, tmp_path):
    got = by_row(queries.stabilize_variant_skus(spark, landing))
    assert (got[1, 4]["sku"], got[1, 4]["renamed_from"]) == ("12cut/Rose Ab/SS6/Hot/008+", "12cut/Rose Ab/SS6/Hot/8+")
    assert [r["renamed_from"] for k, r in got.items() if k != (1, 4)] == [None] * 5
    run, store = PriceListRun(spark, landing), str(tmp_path / "store")
    jobs.save_new_colors(run, run.entries, store)
    again = by_row(PriceListRun(spark, landing, entries=jobs.read_dictionary(spark, run.tables, store)).enriched)
    assert {k: r["sku"] for k, r in again.items()} == {k: r["sku"] for k, r in got.items()}


def test_unrouted_lists_are_read_in_the_layout_that_fits(spark, landing):
    got = by_row(queries.recover_unrouted_lists(spark, landing))
    assert {k: (r["parser_name"], r["color_code"], r["fixation"], r["cut"], r["sku"]) for k, r in got.items()} == {
        (3, 3): ("cut", "008", None, None, None),
        (3, 4): ("cut", None, None, None, None),
        (3, 5): ("cut", None, None, None, None),
        (3, 6): ("cut", "077", None, None, None),
        (4, 3): ("k9", None, "sew", None, None),
        (4, 4): ("k9", None, "sew", None, None),
    }
    moved = by_row(queries.recover_unrouted_lists(spark, landing, faceted_at=layouts.FacetedColumns(price=4)))
    assert (got[3, 3]["price"], moved[3, 3]["price"]) == (Decimal("10.5"), 5)


def test_stock_is_held_against_received_and_sold(spark, landing):
    got = by_row(queries.reconcile_stock(spark, landing))
    assert {k: tuple(map(int, (r["received"], r["sold"], r["quantity"], r["difference"]))) for k, r in got.items()} == {
        (1, 5): (7, 0, 5, -2),
        (2, 3): (10, 4, 7, 1),
    }


def test_offer_periods_equal_a_plain_walk(spark):
    """Prices of two SKUs over eight lists; None: not offered. The lists are given out of order."""
    prices = {"a": [1, 1, 2, None, 2, 2, 1, 1], "b": [None, 5, 5, 5, 5, None, None, None]}
    day = [datetime(2026, 1, 1) + timedelta(days=k) for k in range(8)]
    lists = [(k, f"l{k}", "s", "kind", day[k], day[7 - k]) for k in (3, 1, 0, 2, 7, 5, 6, 4)]
    lists = spark.createDataFrame(lists, "file_id long, source_file string, supplier string, kind string, modified_at timestamp, landed_at timestamp")
    products = [(k, f"l{k}", sku, Decimal(p)) for sku, all_prices in prices.items() for k, p in enumerate(all_prices) if p]
    products = spark.createDataFrame(products, "file_id long, source_file string, sku string, price decimal(38,18)")
    got = price_lists.offer_periods(price_lists.price_history(products, lists), lists).collect()
    found = {(r["sku"], r["file_id"]): (int(r["min_price"]), r["valid_from"], r["valid_to"], r["lists"]) for r in got}
    assert found == {
        ("a", 0): (1, day[0], day[2], 2),
        ("a", 2): (2, day[2], day[3], 1),
        ("a", 4): (2, day[4], day[6], 2),
        ("a", 6): (1, day[6], None, 2),
        ("b", 1): (5, day[1], day[5], 4),
    }


def test_stock_feed(spark):
    entries = spark.createDataFrame([("12cut/Rose AB/SS6/Hot/008+", 1), ("12cut/ROSE ab/SS6/Hot/8+", 2), ("Plain", 3), ("gone", 4), (None, 5)], "article string, entry_order long")
    offers = [
        (2, "12cut/Rose Ab/SS6/Hot/8+", 10, 3), (3, " 12cut/rose ab/ss6/hot/008+ ", None, 4), (4, "plain", 5, None), (5, "plain", 6, -1), (6, "PLAIN", -6, 1), (7, None, 1, 1), (8, "plain", 4, 2),
    ]
    catalog = spark.createDataFrame(offers, "catalog_row long, sku string, price long, quantity int").withColumn("quantity", F.col("quantity").cast("decimal(38,18)"))
    got = {r["article"]: (r["offers"], r["price"], int(r["quantity"])) for r in price_lists.stock_feed(entries, catalog).collect()}
    assert got == {"12cut/ROSE ab/SS6/Hot/8+": (2, 10, 7), "Plain": (2, 4, 2), "gone": (0, None, 0)}


def test_export_thresholds(spark, data_dir, tmp_path):
    text = lambda *values: [None if v is None else ("text" if isinstance(v, str) else "number", str(v), None) for v in values]
    rows = [("e.xlsx", 1, text("head")), ("e.xlsx", 2, text("s", "n", 1, 1, "A")), ("e.xlsx", 3, text("s ", "n", -1, "=B2", "A ")), ("e.xlsx", 4, text(None, "n", 1, 1)), ("e.xlsx", 5, text(None, "n", 1, 1)), ("e.xlsx", 6, text(" "))]
    sheet = spark.createDataFrame(rows, SCHEMAS["catalog_sheet"])
    findings = audit.check_thresholds(sheet, 0.5, {(None, "empty_sku"): 1.0, ("A", "duplicate_sku"): 0.4})
    got = {(r["category"], r["problem"]): (r["rows"], r["faulty"], r["exceeded"]) for r in findings.collect()}
    assert len(got) == 16 and got["A", "duplicate_sku"] == (2, 1, True) and got["A", "negative_price"] == (2, 1, False)
    assert got[None, "empty_sku"] == (2, 2, False) and got[None, "duplicate_sku"] == (2, 0, False) and got["A", "formula_quantity"] == (2, 1, False)
    audit.threshold_report(findings).write.partitionBy("export_file").text(str(tmp_path / "reports"))
    (report,) = [p.read_text() for p in (tmp_path / "reports").rglob("*.txt")]
    assert report.startswith("# e.xlsx\n\nDo not import") and "| A | duplicate_sku | 1 | 2 | 50.00 | **exceeded** |" in report.splitlines()

    sheet = queries._tables(spark, f"{data_dir}/sf0.001").catalog_sheet
    sums = {(r[0], r[1]): r[2] for r in audit.check_thresholds(sheet).groupBy("export_file", "problem").agg(F.sum("faulty")).collect()}
    profile = {r["export_file"]: r for r in audit.audit_catalog(sheet).collect()}
    assert sums and all(n == profile[file][problem] for (file, problem), n in sums.items())


@pytest.fixture
def written(monkeypatch):
    """The columns of every stage with products that a run writes between extraction and result."""
    found = []
    monkeypatch.setattr(pipeline, "written_stage", lambda df: found.append(set(df.columns)) or written_stage(df))
    yield lambda: [columns for columns in found if "price" in columns]


@pytest.mark.parametrize("name", ["offer_periods", "price_list_history", "reconcile_stock"])
def test_products_read_once_are_not_written_again(spark, landing, written, name):
    assert getattr(queries, name)(spark, landing).count()
    assert written() == []


@pytest.mark.parametrize(
    "name, spared", [("marketplace_stock_feed", {"name", "cut"}), ("catalog_import_delta", {"cut", "fixation"}), ("review_duplicate_skus", {"source_sheet"})]
)
def test_only_what_the_result_needs_is_sorted(spark, landing, written, name, spared):
    if name == "catalog_import_delta":
        path = f"{landing}/catalog_sheet.parquet"
        spark.createDataFrame([], SCHEMAS["catalog_sheet"]).write.mode("ignore").parquet(path)
    getattr(queries, name)(spark, landing).count()
    [columns] = written()
    assert "sku" in columns and not columns & spared
