"""Whole builds, concurrent dictionary writers and small reports, on built tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from builders import color_book, price_files, sheet_rows
from facetflow.operators import inbox, layouts, quality
from facetflow.plans import jobs, queries
from facetflow.sources.tables import Tables

HEAD = ["Артикул WB и Ozon", "Грани", "Цвет", "Размер", "Тип", "Артикул цвета"]


def write_landing(spark, folder, files):
    """files: name -> sheets (see builders.sheet_rows)."""
    price_files(spark, [(k, name) for k, name in enumerate(files, 1)]).write.parquet(f"{folder}/price_files.parquet")
    for k, (name, sheets) in enumerate(files.items(), 1):
        sheet_rows(spark, k, name, sheets).write.mode("append").parquet(f"{folder}/sheet_rows.parquet")
    color_book(spark, 0, [("Colors", {1: HEAD, 2: ["x", "12cut", "Rose", "SS6", "Hot", "008"]})]).write.parquet(f"{folder}/color_book.parquet")
    titles = [("Round", "16cut_hot.xlsx"), ("Sewn", "K9.xlsx")]
    spark.createDataFrame(titles, "source_sheet string, target_file string").write.parquet(f"{folder}/sheet_titles.parquet")
    return folder


def faceted(color):
    return {3: [color, "SS6", 1, 10, 5, 1, 4, None]}


def test_only_the_failing_list_of_a_workbook_is_left_out(spark, tmp_path):
    sewn = {3: ["Moon", "Drop", "8*8", "=1/0", 1, 9, 4, 7, None]}
    workbook = {"svodka_1.xlsx": [("Round", faceted("Rose")), ("Sewn", sewn)], "K9_b.xlsx": [("A", sewn)]}
    landing = write_landing(spark, str(tmp_path / "in"), workbook)
    out = str(tmp_path / "out")
    assert [r["sku"] for r in jobs.build_catalog(spark, landing, out).collect()] == ["16cut/Rose/SS6/Hot/008"]
    issues = {(r["rule"], r["source_file"]) for r in jobs.read_issue_log(spark, f"{out}/issues").collect()}
    assert issues == {("file_failed", "K9.xlsx"), ("file_failed", "K9_b.xlsx"), ("no_parser", "svodka_1.xlsx")}


def test_concurrent_runs_lose_no_color(spark, tmp_path):
    store = str(tmp_path / "store")
    folders = [write_landing(spark, str(tmp_path / color), {"16cut.xlsx": [("A", faceted(color))]}) for color in ("Topaz", "Opal", "Ruby")]
    with ThreadPoolExecutor(3) as pool:
        added = list(pool.map(lambda folder: jobs.update_color_dictionary(spark, folder, store).collect(), folders))
    assert [len(x) for x in added] == [1, 1, 1] and sorted(x[0]["generation"] for x in added) == [1, 2, 3]
    entries = jobs.read_dictionary(spark, Tables(spark, folders[0]), store).collect()
    assert {r["color"] for r in entries} == {"Rose", "Topaz", "Opal", "Ruby"}
    assert sorted(r["color_code"] for r in entries) == ["008", "203", "204", "205"]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    sewn = {2: [" ", None], 3: ["Moon", "Drop", "8*8", 3, 1, 9, 4, "=F3-G3", None], 4: [None, None, " 6MM", True, 1, 9, 4, 7, "#REF!"], 5: []}
    files = {"16cut.xlsx": [("A", faceted("Rose"))], "12cut_hot.xlsx": [("A", faceted("Rose"))], "K9.xlsx": [("A", sewn)], "notes.xlsx": [("A", faceted("x"))]}
    return write_landing(spark, str(tmp_path_factory.mktemp("small")), files)


def test_family_counts(spark, small):
    assert {tuple(r) for r in queries.family_counts(spark, small).collect()} == {("12cut", 1), ("16cut", 1), ("k9", 2)}


def test_preview_in_source_order(spark, small):
    assert [(r["rank"], r["source_row"], r["size"]) for r in queries.preview_products(spark, small).collect()] == [(1, 3, "8x8"), (2, 4, "6MM")]


def test_cells_cleaned_and_counted_once_for_repeated_rows(spark):
    rows = sheet_rows(spark, 1, "k9.xlsx", [("A", {2: [" ", None], 3: [" Moon\t", "=A1"], 4: [5, True], 5: [None, None]})])
    rows = rows.union(rows)
    cleaned = {(r["source_row"], r["position"]): r["cleaned"] for r in inbox.cleaned_cells(rows).collect()}
    assert cleaned == {(2, 0): None, (3, 0): "Moon", (3, 1): "=A1", (4, 0): "5", (4, 1): "true"}
    kinds = {r["position"]: tuple(r)[2:] for r in inbox.profile_cell_kinds(rows).collect()}  # number, formula, text, empty, other
    assert kinds == {0: (1, 0, 2, 1, 0), 1: (1, 1, 0, 2, 0)}
    kept = {r["source_row"]: (r["kept_ingest"], r["kept_audit"]) for r in inbox.drop_blank_rows(rows).collect()}
    assert kept == {2: (True, False), 3: (True, True), 4: (True, True), 5: (False, False)}
    assert tuple(quality.positions_per_file(rows).head()) == (1, 8, 4)


def test_first_layout_that_accepts_a_file_reads_it(spark, small):
    tables = Tables(spark, small)

    def names(rows):
        return rows.select("file_id", "source_file", "parser_name")

    both = [("notes", lambda name: name.startswith("notes"), names), ("rest", lambda name: ~name.startswith("K9"), names)]
    got = layouts.apply_layouts(tables.price_files, tables.raw("sheet_rows"), both).collect()
    assert {(r["source_file"], r["parser_name"]) for r in got} == {("notes.xlsx", "notes"), ("16cut.xlsx", "rest"), ("12cut_hot.xlsx", "rest")}


def test_rebuilt_dictionary_equals_runs_day_by_day(spark, tmp_path):
    """The same lists, once rebuilt at a stroke and once landed one day after the other."""
    days = [["Rose AB", "Opal"], ["opal ", "Topaz AB"], ["Rose"], ["Topaz", "Jet", "Opal AB AB", "Opal AB"]]
    rows = {f"16cut_{9 - k}.xlsx": [("A", {3 + n: [c, "SS6", 1, 10, 5, 1, 4, None] for n, c in enumerate(colors)})] for k, colors in enumerate(days)}
    landing = write_landing(spark, str(tmp_path / "in"), rows)
    files = spark.read.parquet(f"{landing}/price_files.parquet").withColumn("landed_at", F.expr("landed_at + make_dt_interval(cast(file_id as int))"))
    spark.createDataFrame(files.collect(), files.schema).write.mode("overwrite").parquet(f"{landing}/price_files.parquet")
    got = {r["color"]: (r["generation"], r["color_code"]) for r in jobs.rebuild_dictionary(spark, landing, str(tmp_path / "rebuilt")).collect()}

    store, want = str(tmp_path / "store"), {}
    for k, (name, sheets) in enumerate(rows.items(), 1):
        day = write_landing(spark, str(tmp_path / f"day{k}"), {name: sheets})
        for r in jobs.update_color_dictionary(spark, day, store).collect():
            want[r["color"]] = (r["generation"], r["color_code"])
    assert got == want and len(got) == 7
    tables = Tables(spark, landing)
    both = [{(r["color"], r["color_code"]) for r in jobs.read_dictionary(spark, tables, str(tmp_path / x)).collect()} for x in ("rebuilt", "store")]
    assert both[0] == both[1] and len(both[0]) == 8
