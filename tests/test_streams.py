"""Streams over price lists that land one after the other, on small built sheets."""

import pytest

from builders import color_book, price_files, sheet_rows
from facetflow.plans import jobs
from facetflow.plans.pipeline import CatalogRun
from facetflow.operators import catalog, dictionary
from facetflow.streaming import jobs as streams

HEAD = {1: ["Title"], 2: ["Color", "Size", "Pack", "Price", "In", "Out", "Stock", "Code"]}
FILES = [
    (1, "12cut_hot_a.xlsx", None),
    (2, "16cut_b.xlsx", "damaged"),
    (3, "K9_c.xlsx", None),
    (4, "16cut_d.xlsx", None),
]


def write_files(spark, folder, files):
    price_files(spark, files).coalesce(1).write.mode("append").parquet(f"{folder}/price_files.parquet")


@pytest.fixture
def landing(spark, tmp_path):
    """Rows of four price lists, the second of which is found to be damaged; no file has landed yet."""
    rows = [
        sheet_rows(spark, 1, FILES[0][1], [("A", HEAD | {3: ["Rose", "SS6", 1, 10, 5, 1, -4, None], 4: [None, "SS8", 1, 12, 5, 1, 4, None], 5: ["Rose AB", "SS6", 1, 9, 5, 1, 4, None]})]),
        sheet_rows(spark, 2, FILES[1][1], [("A", HEAD | {3: ["Never Seen", "SS6", 1, -10, 5, 1, 4, None]})]),
        sheet_rows(spark, 3, FILES[2][1], [("A", {3: ["Moon", "Drop", "8*8", "n/a", 1, 5, 1, "=F3-G3", None]})]),
        sheet_rows(spark, 4, FILES[3][1], [("A", HEAD | {3: ["Topaz", "SS6", 1, -1, 5, 1, 4, None], 4: ["Rose AB", "SS6", 1, 9, 5, 1, 4, None]})]),
    ]
    folder = str(tmp_path / "landing")
    for part in rows:
        part.write.mode("append").parquet(f"{folder}/sheet_rows.parquet")
    head = ["Артикул WB и Ozon", "Грани", "Цвет", "Размер", "Тип", "Артикул цвета"]
    color_book(spark, 0, [("Colors", {1: head, 2: ["x", "12cut", "Rose", "SS6", "Hot", "008"]})]).write.parquet(f"{folder}/color_book.parquet")
    spark.createDataFrame([("Nothing", "16cut.xlsx")], "source_sheet string, target_file string").write.parquet(f"{folder}/sheet_titles.parquet")
    return folder


def found(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_catalog_and_dictionary_hold_only_landed_readable_lists(spark, landing, tmp_path):
    out = str(tmp_path / "out")
    write_files(spark, landing, FILES[:1])
    first = found(streams.run_catalog_refresh(spark, landing, out))
    assert sum("color='008'" in r for r in first) == 2 and sum("color='008+'" in r for r in first) == 1 and len(first) == 3
    write_files(spark, landing, FILES[1:2])
    assert found(streams.run_catalog_refresh(spark, landing, out)) == first
    entries = jobs.read_dictionary(spark, jobs.Tables(spark, landing), f"{out}/dictionary")
    assert [r["color"] for r in entries.orderBy("entry_order").collect()] == ["Rose", "Rose AB"]

    # The same as one run over both files.
    run = CatalogRun(spark, landing, quarantine_formula_failures=True, pad_variants=True)
    assert found(catalog.sort_catalog(run.enriched)) == first
    assert found(dictionary.absent_entries(run.entries, run.dictionary_entries).select("color", "color_code")) == ["Row(color='Rose AB', color_code='008+')"]


def test_a_color_keeps_its_code_in_later_batches(spark, landing, tmp_path):
    out = str(tmp_path / "out")
    for file in FILES:
        write_files(spark, landing, [file])
        got = streams.run_catalog_refresh(spark, landing, out)
    rows = got.orderBy("catalog_row").collect()
    assert [r["catalog_row"] for r in rows] == list(range(2, 8))
    assert {r["name"]: r["color"] for r in rows} == {"Rose": "008", "Rose AB": "008+", "Moon Drop": "203", "Topaz": "204"}


def test_issues_follow_landings_and_leave_others_untouched(spark, landing, tmp_path):
    out = str(tmp_path / "out")
    write_files(spark, landing, FILES[:1])
    first = streams.run_validation_stream(spark, landing, out)
    assert [(r["file_id"], r["source_row"], r["rule"]) for r in first.collect()] == [(1, 3, "Negative quantity")]
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "out/issues").rglob("*.parquet")}
    write_files(spark, landing, FILES[1:])
    everything = streams.run_validation_stream(spark, landing, out)
    assert found(everything) == found(CatalogRun(spark, landing).validation) and everything.count() == 3
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "out/issues").rglob("*.parquet")}
    assert before and before.items() < after.items()


def test_a_list_that_lands_again_replaces_its_issues(spark, landing, tmp_path):
    out = str(tmp_path / "out")
    for _ in range(2):
        write_files(spark, landing, FILES[:1])
        got = streams.run_validation_stream(spark, landing, out)
    assert got.count() == 1


def test_a_log_without_issues_reads_back_empty(spark, tmp_path):
    none = spark.createDataFrame([], jobs.ISSUE_LOG_SCHEMA)
    jobs.write_issue_log(none, str(tmp_path / "log"))
    assert jobs.read_issue_log(spark, str(tmp_path / "log")).collect() == []
