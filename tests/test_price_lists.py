"""Price lists over time, on one small landing folder whose rows are made up for these tests."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import cell, color_book, sheet_rows
from facetflow.functions.keys import normalized_key_of
from facetflow.functions.text import DECIMAL
from facetflow.operators.audit import merge_catalog_exports
from facetflow.operators.color_matches import CYRILLIC, LATIN, suggest_color_matches
from facetflow.operators.price_lists import REVIEWED, duplicate_skus, import_delta
from facetflow.plans import jobs, queries
from facetflow.sources.tables import SCHEMAS
from facetflow.sources.versioned import committed_versions, latest_path

HEAD = {1: ["list"], 2: ["color", "size"]}
ROSE, FERN, MOSS = "12cut/Rose/SS5/Hot/301", "12cut/Fern/SS5/Hot/203", "16cut/Moss/SS5/Hot/302"
HOT = "Стразы горячей фиксации"


def faceted(color, price, stock, code):
    return [color, "SS5", None, price, None, None, stock, code]


def sewon(price):
    return ["Jet AB", "Drop", "10MM", price, None, None, None, 4, None]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    files = [  # id, supplier, name, day modified, day landed, error
        (1, "a", "12cut_hot_1.xlsx", 1, 1, None),
        (2, "a", "12cut_hot_2.xlsx", 3, 3, None),
        (3, "a", "12cut_hot_3.xlsx", 2, 9, None),
        (4, "b", "svodka_1.xlsx", 4, 4, None),
        (5, "b", "misc.xlsx", 4, 4, None),
        (6, "b", "12cut_non_1.xlsx", 4, 4, "truncated"),
        (7, "c", "K9_1.xlsx", 4, 4, None),
        (8, "c", "16cut_non_1.xlsx", 4, 4, None),
        (9, "d", "K9_2.xlsx", 4, 4, None),
    ]
    day = lambda n: datetime(2026, 1, n)
    table = [(i, f"/landing/{s}/{n}", n, 1, 1, day(m), day(at), e) for i, s, n, m, at, e in files]
    spark.createDataFrame(table, SCHEMAS["price_files"]).write.parquet(f"{folder}/price_files.parquet")
    bodies = {
        1: [("s", {3: faceted("Rose", 10, 1, "301")})],
        2: [("s", {3: faceted("Rose", 12.5, 5, "301"), 4: faceted("Fern", 7, 2, None)})],
        3: [("s", {3: faceted("Rose", 11, 1, "301"), 4: faceted(None, 9, 1, None)})],
        4: [
            ("Hot", {3: faceted("Moss", 20, 3, "302")}),
            ("Other", {3: faceted("Sand", 20, 3, "303")}),
            ("Sew", {3: sewon("=1/0")}),
        ],
        5: [("s", {3: faceted("Sand", 20, 3, "303")})],
        7: [("s", {3: sewon("=5/0"), 4: sewon(5)})],
        8: [("s", {3: ["nothing here"]})],
        9: [("s", {3: sewon(5)})],
    }
    names = {i: n for i, _, n, *_ in files}
    rows = None
    for i, sheets in bodies.items():
        # The code of a group's first row is carried down, so Fern comes from a sheet of its own.
        if i == 2:
            sheets = [("s", {3: sheets[0][1][3]}), ("t", {3: sheets[0][1][4]})]
        part = sheet_rows(spark, i, names[i], [(t, HEAD | body) for t, body in sheets])
        rows = part if rows is None else rows.unionByName(part)
    rows.unionByName(rows.filter("file_id = 2")).write.parquet(f"{folder}/sheet_rows.parquet")  # one file delivered twice
    head = ["Артикул WB и Ozon", "Грани", "Цвет", "Размер", "Тип", "Артикул цвета"]
    color_book(spark, 0, [("s", {1: head, 2: ["x", "12cut", "Jet", "SS5", "Hot", "008"]})]).write.parquet(f"{folder}/color_book.parquet")
    titles = [("Hot", "16cut_hot_AB.xlsx"), ("Sew", "K9.xlsx")]
    spark.createDataFrame(titles, SCHEMAS["sheet_titles"]).write.parquet(f"{folder}/sheet_titles.parquet")
    exported = [["sku", "name"], [f" {ROSE} ", "Rose", 13.0, 5, HOT + " "], [MOSS, "Moss", 19, 3, HOT], ["old", "Old", 1, 1, HOT]]
    sheet = [("e.xlsx", n + 1, [cell(v) for v in r]) for n, r in enumerate(exported)]
    spark.createDataFrame(sheet, SCHEMAS["catalog_sheet"]).write.parquet(f"{folder}/catalog_sheet.parquet")
    return folder


def test_price_lists_include_mapped_sheets_and_leave_out_failing_lists(spark, landing):
    got = queries.enrich_price_lists(spark, landing).select("file_id", "list_file", "supplier", "kind", "sku", "color_code").collect()
    assert {tuple(r) for r in got} == {
        (1, "12cut_hot_1.xlsx", "a", "12cut_hot", ROSE, "301"),
        (2, "12cut_hot_2.xlsx", "a", "12cut_hot", ROSE, "301"),
        (2, "12cut_hot_2.xlsx", "a", "12cut_hot", FERN, "203"),
        (3, "12cut_hot_3.xlsx", "a", "12cut_hot", ROSE, "301"),
        (4, "16cut_hot_AB.xlsx", "b", "16cut_hot_ab", MOSS, "302"),
        (9, "K9_2.xlsx", "d", "k9", "K9/Jet AB/Drop/10MM/8+", "8+"),
    }
    assert len(got) == 7  # the second row of file 3 repeats its color and code


def test_current_catalog_is_published_once_and_as_csv(spark, landing, tmp_path):
    out = str(tmp_path / "out")
    rows = [jobs.publish_current_catalog(spark, landing, out).orderBy("catalog_row").collect() for _ in range(2)]
    assert [(r.catalog_row, r.file_id, r.sku, r.price) for r in rows[0]] == [
        (2, 9, "K9/Jet AB/Drop/10MM/8+", 5),
        (3, 2, FERN, 7),
        (4, 4, MOSS, 20),
        (5, 2, ROSE, 13),
    ]
    assert len(committed_versions(spark, f"{out}/dictionary", "generation")) == 1
    csv = spark.read.option("header", True).csv(latest_path(spark, f"{out}/catalog_csv", "version"))
    assert csv.columns[:4] == ["Артикул", "Наименование", "Цена", "Количество"] and len(csv.columns) == 10
    in_order = sorted(csv.select("*", "_metadata.file_path").collect(), key=lambda r: r.file_path)  # files follow the catalog by name
    assert [tuple(r)[1:4] for r in in_order] == [("Jet AB Drop", "5", "4"), ("Fern", "7", "2"), ("Moss", "20", "3"), ("Rose", "13", "5")]
    log = {(r.rule, r.file_id) for r in jobs.read_issue_log(spark, f"{out}/issues").collect()}
    assert log == {("file_failed", 4), ("file_failed", 6), ("file_failed", 7), ("no_parser", 5), ("superseded", 1), ("superseded", 3)}


def test_empty_catalog_is_written_with_its_headers(spark, landing, tmp_path):
    from facetflow.operators.catalog import sort_catalog, write_csv

    nothing = queries.enrich_products(spark, landing).filter("file_id < 0")
    path = write_csv(sort_catalog(nothing), str(tmp_path))
    assert [r.value.split(",")[0] for r in spark.read.text(path).collect()] == ["Артикул"]


def test_price_history_follows_modification_not_landing(spark, landing):
    got = queries.price_list_history(spark, landing).filter("supplier = 'a'").orderBy("sku", "modified_at").collect()
    assert [(r.sku, r.file_id, r.min_price, r.max_price, r.previous_file_id, r.previous_max_price, r.change) for r in got] == [
        (FERN, 2, 7, 7, None, None, None),
        (ROSE, 1, 10, 10, None, None, None),
        (ROSE, 3, 9, 11, 1, 10, -1),
        (ROSE, 2, Decimal("12.5"), Decimal("12.5"), 3, 11, Decimal("3.5")),
    ]


def test_import_delta_carries_only_differences(spark, landing):
    got = queries.catalog_import_delta(spark, landing).collect()
    assert {(r.sku, r.change, r.price, r.old_price) for r in got} == {
        (FERN, "new", 7, None),
        ("K9/Jet AB/Drop/10MM/8+", "new", 5, None),
        (MOSS, "changed", 20, 19),
        ("old", "gone", None, 1),
    }


def test_nothing_is_left_to_import_after_an_import(spark, landing):
    run = queries._lists(spark, landing)
    columns = ["sku", F.lit("later.xlsx").alias("export_file"), F.col("catalog_row").cast("int").alias("source_row")]
    imported = run.current_catalog.select(*columns, "name", "category", F.col("price").cast(DECIMAL), "quantity")
    master = merge_catalog_exports(run.tables.catalog_sheet, imported)
    assert [(r.sku, r.change) for r in import_delta(run.current_catalog, master).collect()] == [("old", "gone")]


def test_skipped_files_are_explained(spark, landing):
    got = queries.diagnose_skipped_files(spark, landing).collect()
    assert {(r.file_id, r.reason, r.error, r.faceted_rows, r.sewon_rows, r.fits) for r in got} == {
        (5, "unrouted", None, 1, 0, "cut"),
        (6, "unreadable", "truncated", 0, 0, None),
        (7, "failing_formula", None, 0, 2, "k9"),
        (8, "no_products", None, 0, 0, None),
    }


def test_codes_that_change_on_a_repeat_run(spark, landing):
    got = queries.unstable_skus(spark, landing).filter("file_id = 9").collect()
    assert [(r.color_code, r.next_color_code, r.next_sku) for r in got] == [("8+", "008+", "K9/Jet AB/Drop/10MM/008+")]


def test_repeated_skus_show_what_differs(spark):
    schema = "catalog_row long, supplier string, sku string, price long, quantity decimal(38,18), " + ", ".join(
        f"{c} string" for c in REVIEWED if c not in ("price", "quantity")
    )
    row = lambda n, supplier, sku, price, quantity, cut: (n, supplier, sku, price, quantity, "n", "c", "x", "s", None, "Hot", cut)
    five = Decimal(5)
    rows = [
        row(4, "b", "A ", 3, five, "12cut"), row(2, "a", "A", 2, None, "12cut"), row(3, "a", "a", 2, five, "12cut"),
        row(5, None, "B", None, None, None), row(6, None, "B", None, None, None), row(7, "a", " ", 1, five, None), row(8, "a", None, 1, five, None),
    ]
    got = {r.sku: tuple(r)[1:] for r in duplicate_skus(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"A": ([2, 4], ["a", "b"], ["price", "quantity"], 2, 3, 5), "B": ([5, 6], [], [], None, None, 0)}


def edits(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_color_matches_equal_a_comparison_of_all_pairs(spark, most):
    rng = random.Random(5)
    names = {normalized_key_of("".join(rng.choice("abав е") for _ in range(rng.randint(1, 5)))) for _ in range(90)} - {None}
    names = sorted(names, key=lambda x: rng.random())
    known, new = names[:25], names[25:]
    look = str.maketrans(CYRILLIC, LATIN)
    want = set()
    for n, key in enumerate(new):
        near = [(edits(key.translate(look), c.translate(look)), c) for c in known + new[:n]]
        want |= {(key, c, d) for d, c in near if d == min(near)[0] <= most}
    got = suggest_color_matches(
        spark.createDataFrame([(k, n + 1) for n, k in enumerate(new)], "normalized_key string, first_rank long"),
        spark.createDataFrame([(k, "001") for k in known], "key string, color_code string"),
        most,
    ).collect()
    assert {(r.normalized_key, r.candidate, r.distance) for r in got} == want and len(got) == len(want)
    assert all((r.color_code is None) == (r.source == "new") for r in got)
