"""Enrichment, validation and the dictionary, on small rows with expected values written by hand."""

from decimal import Decimal

from pyspark.sql import functions as F

from builders import color_book, price_files
from facetflow.operators import codes, dictionary, enrich, quality

PRODUCT = (
    "source_row int, color string, shape string, size string, sku string, color_code string, fixation string, cut string, "
    "price decimal(38,18), quantity decimal(38,18)"
)
ROWS = [
    (1, "lime  ab", None, "SS7", None, "055+", "hot", "12cut", Decimal("4.01"), Decimal(3)),
    (2, "LIME", "pear drop", "7*12", " ", "055", "sew", None, Decimal("-4.5"), Decimal(-1)),
    (3, "Lime", None, "SS7", "own/1", None, "non", "16cut", Decimal(4), None),
    (4, None, None, " ", None, None, "non", "16cut", None, Decimal(0)),
]


def products(spark):
    fixed = {"file_id": F.lit(1).cast("long"), "sheet_index": F.lit(0), "source_file": F.lit("f.xlsx"), "source_sheet": F.lit("s")}
    return spark.createDataFrame(ROWS, PRODUCT).withColumns(fixed | {"parser_name": F.when(F.col("fixation") == "sew", "k9").otherwise("cut")})


def test_names_skus_and_catalog_columns(spark):
    rows = enrich.enrich(products(spark))
    got = {r.source_row: (r.name, r.sku, r.category) for r in rows.collect()}
    assert got == {
        1: ("Lime AB", "12cut/Lime Ab/SS7/Hot/055+", "Стразы горячей фиксации"),
        2: ("Lime Pear Drop", "K9/Lime/Pear Drop/7x12/055", "Пришивные стразы"),
        3: ("Lime", "own/1", "Стразы холодной фиксации"),
        4: (None, None, "Стразы холодной фиксации"),
    }
    shown = enrich.project_catalog(rows).orderBy("source_row").collect()
    assert [(r.price, r.color, r.fixation) for r in shown] == [(5, "055+", "Hot"), (-4, "055", "K9"), (4, "Lime", "Non"), (None, None, "Non")]


def test_each_broken_rule_is_reported(spark):
    found = quality.validate_products(enrich.enrich(products(spark)))
    assert {(r.source_row, r.rule, r.severity) for r in found.collect()} == {
        (2, "Negative price", "error"),
        (2, "Negative quantity", "error"),
        (3, "Missing quantity", "warning"),
        (3, "Missing color_code", "warning"),
        (4, "Missing size", "warning"),
        (4, "Missing price", "warning"),
        (4, "Missing color_code", "warning"),
    }


def test_summary_counts_each_file_once(spark):
    files = price_files(spark, [(1, "12cut_a.xlsx"), (2, "notes.xlsx", "broken"), (3, "notes2.xlsx"), (4, "k9.xlsx", "broken")])
    rows = products(spark)
    failed = quality.quarantine_files(files, rows)
    issues = quality.collect_issues(quality.validate_products(enrich.enrich(rows)), failed, files)
    new = spark.createDataFrame([("x",)], "normalized_key string")
    got = quality.run_summary(files, rows, failed, issues, new).first().asDict()
    assert got == dict(
        files_found=4, files_processed=1, files_skipped=3, files_failed=2, records_created=4, records_12cut=1,
        records_16cut=2, records_k9=1, info=3, warnings=7, errors=4, new_colors=1,
    )


def test_dictionary_columns_are_found_by_name_and_the_last_entry_wins(spark):
    first = {2: [" ", None], 3: ["Артикул цвета", "Цвет"], 4: ["7", "Lime"], 5: [None, "Plum"], 6: ["52+", "Plum AB"]}
    second = {1: ["Цвет", "Размер", "Артикул цвета"], 2: [" LIME ", "SS7", "008"]}
    book = color_book(spark, 0, [("a", {1: ["Цвет", "Артикул цвета"], 2: ["Old", "001"]})]).unionByName(
        color_book(spark, 5, [("a", first), ("no headers", {1: ["Lime", "9"]}), ("b", second)])
    )
    latest = dictionary.read_latest_generation(book)
    assert [(r.entry_order, r.color, r.size, r.color_code) for r in latest.orderBy("entry_order").collect()] == [
        (1, "Lime", None, "7"),
        (2, "Plum AB", None, "52+"),
        (3, "LIME", "SS7", "008"),
    ]
    keys = dictionary.latest_per_key(latest).filter("level = 'normalized'").collect()
    assert {r.key: r.color_code for r in keys} == {"lime": "008", "plum ab": "52+"}
    assert {r.color_code: (r.number, r.display) for r in dictionary.parse_codes(latest).collect()} == {
        "7": (7, "007"), "52+": (52, "052+"), "008": (8, "008"),
    }
    changes = dictionary.dictionary_generation_diff(dictionary.load_dictionary(book), book).collect()
    assert {(r.key, r.change) for r in changes} == {("old", "removed"), ("lime", "added"), ("plum ab", "added")}


def test_entries_of_new_colors(spark):
    new = spark.createDataFrame(
        [("mint", 1, "Mint", "12cut", " SS7", "hot"), ("mint ab", 2, "Mint AB", "pear drop", "10MM", "sew")],
        "normalized_key string, first_rank long, color string, cut_or_shape string, size string, fixation string",
    )
    given = spark.createDataFrame([("mint", "8"), ("mint ab", "8+")], "normalized_key string, color_code string")
    got = codes.build_dictionary_entries(new, given).orderBy("first_rank").collect()
    assert [(r.article, r.cut, r.type, r.color_code) for r in got] == [
        ("12cut/Mint/SS7/Hot/008", "12cut", "Hot", "008"),
        ("K9/Mint AB/Pear Drop/10MM/008+", "K9", "K9", "008+"),
    ]
