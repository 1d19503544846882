"""Consolidated workbooks, late files, streams over table folders and number parsing, on built rows."""

from datetime import timedelta
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from builders import T0, price_files, sheet_rows
from facetflow.functions.text import text_to_decimal
from facetflow.operators import codes, inbox, layouts, routing
from facetflow.sources.tables import SCHEMAS
from facetflow.streaming import jobs as streams

BODY = {3: ["Amber", "SS7", 720, 88, 3, 1, 2, "071"], 4: [None, "SS9", 720, 91, 5, 1, 4, None]}


def test_split_sheets_become_price_lists(spark):
    files = price_files(spark, [(1, "svodka_may.xlsx"), (2, "12cut_non.xlsx")])
    rows = sheet_rows(spark, 1, "svodka_may.xlsx", [("Hot 12", BODY), ("Notes", BODY)]).union(sheet_rows(spark, 2, "12cut_non.xlsx", [("s", BODY)]))
    titles = spark.createDataFrame([("Hot 12", "12cut_hot.xlsx"), ("K9", "K9.xlsx")], SCHEMAS["sheet_titles"])
    named = routing.with_split_sheets(rows, titles)
    got = {(r.file_id, r.source_sheet, r.fixation, r.source_row) for r in layouts.extract_products(files, named).collect()}
    assert got == {(1, "Hot 12", "hot", 3), (1, "Hot 12", "hot", 4), (2, "s", "non", 3), (2, "s", "non", 4)}
    counts = {r.status: r.sheets for r in routing.reconcile_sheets(files, rows, titles).collect()}
    assert counts == {"created": 1, "unknown": 1, "skipped": 1}
    assert routing.split_by_sheet(files.filter("file_id = 2"), rows, titles).count() == 0


def test_overtaken_with_many_late_files_and_ties(spark):
    draw = Random(5)
    rows = []
    for k in range(150):
        modified = T0 + timedelta(days=draw.randrange(30))
        rows.append((k, "p", f"f{k}", 1, 1, modified, modified + timedelta(days=draw.choice([0, 1, 3, 5, 9, 20])), None))
    got = {r.file_id: r.overtaken for r in inbox.late_arrivals(spark.createDataFrame(rows, SCHEMAS["price_files"])).collect()}
    late = [r for r in rows if r[6] - r[5] > timedelta(days=2)]
    assert got == {r[0]: sum(o[5] > r[5] and o[6] < r[6] for o in rows) for r in late}


def test_stream_takes_files_added_to_a_table_folder(spark, tmp_path):
    folder, out = str(tmp_path / "landing"), str(tmp_path / "out")
    late = [(k, "p", f"f{k}.xlsx", 1, 1, T0, T0 + timedelta(days=k), None) for k in range(6)]
    seen = []
    for part in (late[:4], late[4:]):
        spark.createDataFrame(part, SCHEMAS["price_files"]).write.mode("append").parquet(f"{folder}/price_files.parquet")
        seen.append(sorted(r.file_id for r in streams.run_late_file_alerts(spark, folder, out).collect()))
    assert seen == [[3], [3, 4, 5]]


def test_numbers_round_half_to_even_at_eighteen_places(spark):
    made = {"0.1234567890123456785": "0.123456789012345678", "0.1234567890123456775": "0.123456789012345678", "-0.12345678901234567850": "-0.123456789012345678", "0.12345678901234567851": "0.123456789012345679", "12": "12"}
    rows = spark.createDataFrame([(x,) for x in made], "x string").select("x", text_to_decimal(F.col("x")).alias("y")).collect()
    assert {r.x: r.y for r in rows} == {k: Decimal(v) for k, v in made.items()}


def test_allocations_always_say_whether_a_code_is_inherited(spark):
    new = spark.createDataFrame([("mint", 1, "Mint"), ("mint ab", 2, "Mint AB")], "normalized_key string, first_rank long, color string")
    known = spark.createDataFrame([("jade", "300")], "key string, color_code string")
    got = {r.normalized_key: r.inherited for r in codes.allocate_codes(new, known).collect()}
    assert got == {"mint": False, "mint ab": True}
