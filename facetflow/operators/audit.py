"""Auditing exported catalog workbooks, as read back row by row.

Cells are bound by position: 0 sku, 1 name, 2 price, 3 quantity, 4 category,
5 color, 6 size, 7 shape, 8 fixation, 9 cut. Row 1 is the header. Every
counter is a partial aggregate computed next to the scan; only per-file and
per-SKU partial results cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetflow.functions.text import DECIMAL, clean_text, is_formula, strip_ws, text_to_decimal

SKU, NAME, PRICE, QUANTITY, CATEGORY, COLOR, SIZE, SHAPE, FIXATION, CUT = range(10)
HEADER_ROW = 1


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def is_empty_cell(cell: Column) -> Column:
    """Missing, NULL, or text that is only whitespace (any kind's text)."""
    text = cell.getField("text")
    return cell.isNull() | text.isNull() | (F.length(strip_ws(text)) == 0)


def audited_rows(catalog_sheet: DataFrame) -> DataFrame:
    """Data rows that the audit looks at: not the header, not all-empty."""
    non_empty = F.exists(F.col("cells"), lambda c: ~is_empty_cell(c))
    return catalog_sheet.filter((F.col("source_row") != HEADER_ROW) & non_empty)


def _number_cell_value(cell: Column) -> Column:
    return F.when(cell.getField("kind") == "number", text_to_decimal(strip_ws(cell.getField("text"))))


def row_problems() -> dict[str, Column]:
    """What can be wrong with a single row, and whether it is."""
    qty = _cell(QUANTITY)
    formula = F.coalesce(is_formula(qty), F.lit(False)) | F.coalesce(qty.getField("text").startswith("="), F.lit(False))
    places = {"sku": SKU, "name": NAME, "price": PRICE, "quantity": QUANTITY, "shape": SHAPE, "fixation": FIXATION, "cut": CUT}
    return {
        **{f"empty_{name}": is_empty_cell(_cell(i)) for name, i in places.items()},
        "negative_price": F.coalesce(_number_cell_value(_cell(PRICE)) < 0, F.lit(False)),
        "negative_quantity": F.coalesce(_number_cell_value(qty) < 0, F.lit(False)),
        "formula_quantity": ~is_empty_cell(qty) & formula,
    }


def audit_counters(rows: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).alias("rows"), *[F.count_if(found).alias(name) for name, found in row_problems().items()]]


COUNTER_COLUMNS = [
    "rows",
    "empty_sku",
    "empty_name",
    "empty_price",
    "empty_quantity",
    "empty_shape",
    "empty_fixation",
    "empty_cut",
    "negative_price",
    "negative_quantity",
    "formula_quantity",
    "duplicate_sku",
]


def sku_counts(rows: DataFrame) -> DataFrame:
    """(export_file, sku, n) over stripped non-empty SKUs of audited rows."""
    return (
        rows.select("export_file", clean_text(_cell(SKU).getField("text")).alias("sku"))
        .filter(F.col("sku").isNotNull())
        .groupBy("export_file", "sku")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def audit_catalog(catalog_sheet: DataFrame) -> DataFrame:
    """One row of counters per export file; header-only files give zeros."""
    rows = audited_rows(catalog_sheet)
    counters = rows.groupBy("export_file").agg(*audit_counters(rows))
    surplus = (
        sku_counts(rows)
        .groupBy("export_file")
        .agg(F.sum(F.col("n") - 1).alias("duplicate_sku"))
    )
    files = catalog_sheet.select("export_file").distinct()
    out = files.join(counters, "export_file", "left").join(surplus, "export_file", "left")
    return out.select(
        "export_file", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTER_COLUMNS]
    )


def category_counts(catalog_sheet: DataFrame) -> DataFrame:
    """Audited rows per (export file, stripped non-blank category)."""
    return (
        audited_rows(catalog_sheet)
        .select("export_file", clean_text(_cell(CATEGORY).getField("text")).alias("category"))
        .filter(F.col("category").isNotNull())
        .groupBy("export_file", "category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_keys(catalog_sheet: DataFrame) -> DataFrame:
    """SKUs seen on two or more rows of one export, with their ascending rows.

    Counting happens first with partial aggregation; only the SKUs that are
    actually repeated go back to fetch their row numbers, so the row lists are
    built for duplicates only.
    """
    rows = audited_rows(catalog_sheet).select(
        "export_file", "source_row", clean_text(_cell(SKU).getField("text")).alias("sku")
    ).filter(F.col("sku").isNotNull())
    repeated = rows.groupBy("export_file", "sku").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return (
        rows.join(repeated.select("export_file", "sku"), ["export_file", "sku"], "left_semi")
        .groupBy("export_file", "sku")
        .agg(F.sort_array(F.collect_list("source_row")).alias("rows"), (F.count(F.lit(1)) - 1).alias("surplus"))
    )


def problem_rows(catalog_sheet: DataFrame) -> DataFrame:
    """(export_file, source_row, problem) for empty SKU, price or quantity cells."""
    checks = [("empty_sku", SKU), ("empty_price", PRICE), ("empty_quantity", QUANTITY)]
    problems = F.filter(
        F.array(*[F.when(is_empty_cell(_cell(i)), F.lit(name)) for name, i in checks]), lambda x: x.isNotNull()
    )
    return audited_rows(catalog_sheet).select("export_file", "source_row", F.explode(problems).alias("problem"))


# Problems that can keep an export from being imported. Shape, fixation and cut are left empty where a layout has none.
THRESHOLD_PROBLEMS = [
    "empty_sku", "empty_name", "empty_price", "empty_quantity", "negative_price", "negative_quantity", "formula_quantity", "duplicate_sku"
]


def check_thresholds(catalog_sheet: DataFrame, permitted: float = 0.01, exceptions: dict[tuple[str | None, str], float] | None = None) -> DataFrame:
    """Share of faulty rows for each export, category and problem, held against the permitted one.

    ``exceptions`` permits other shares for a (category, problem). A row counts as duplicate_sku
    if its SKU stands further up in the same export already.
    """
    sku = clean_text(_cell(SKU).getField("text"))
    # Rows without a SKU repeat nothing; each is a group of its own, so that they don't gather in one task.
    same = Window.partitionBy("export_file", "sku", F.when(F.col("sku").isNull(), F.col("source_row"))).orderBy("source_row")
    found = row_problems()
    rows = audited_rows(catalog_sheet).select(
        "export_file",
        "source_row",
        sku.alias("sku"),
        clean_text(_cell(CATEGORY).getField("text")).alias("category"),
        *[found[name].alias(name) for name in THRESHOLD_PROBLEMS[:-1]],
    )
    rows = rows.withColumn("duplicate_sku", F.row_number().over(same) > 1)
    counts = rows.groupBy("export_file", "category").agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(name).alias(name) for name in THRESHOLD_PROBLEMS])
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("problem"), F.col(name).alias("faulty")) for name in THRESHOLD_PROBLEMS]))
    limit = F.lit(permitted)
    for (category, problem), share in (exceptions or {}).items():
        limit = F.when(F.col("category").eqNullSafe(F.lit(category)) & (F.col("problem") == problem), share).otherwise(limit)
    shares = counts.select("export_file", "category", "rows", each).withColumn("share", F.col("faulty") / F.col("rows"))
    return shares.select("export_file", "category", "problem", "rows", "faulty", "share", (F.col("share") > limit).alias("exceeded"))


def threshold_report(findings: DataFrame) -> DataFrame:
    """The findings of each export as lines of Markdown (`line`), in order within each partition."""
    shown = F.regexp_replace(F.coalesce("category", F.lit("(none)")), r"[|\r\n]+", " ")
    verdict = F.when(F.col("exceeded"), "**exceeded**").otherwise("ok")
    cells = [shown, F.col("problem"), F.col("faulty"), F.col("rows"), F.format_number(F.col("share") * 100, 2), verdict]
    row = F.concat(F.lit("| "), F.concat_ws(" | ", *[c.cast("string") for c in cells]), F.lit(" |"))
    body = findings.select("export_file", F.lit(1).alias("part"), "category", "problem", row.alias("line"))
    answer = F.when(F.bool_or("exceeded"), "Do not import: some shares are exceeded.").otherwise("May be imported.")
    head = ["\n| category | problem | faulty | rows | share, % | |", "| --- | --- | --- | --- | --- | --- |"]
    title = F.concat_ws("\n", F.concat(F.lit("# "), F.col("export_file")), F.lit(""), F.col("answer"), *map(F.lit, head))
    none = F.lit(None).cast("string")
    heads = findings.groupBy("export_file").agg(answer.alias("answer")).select("export_file", F.lit(0).alias("part"), none.alias("category"), none.alias("problem"), title.alias("line"))
    ordered = heads.unionByName(body).repartition("export_file").sortWithinPartitions("export_file", "part", "category", "problem")
    return ordered.select("export_file", "line")


def sku_price_conflicts(catalog_sheet: DataFrame) -> DataFrame:
    """SKUs offered at two or more distinct numeric prices across all exports."""
    priced = (
        catalog_sheet.filter(F.col("source_row") != HEADER_ROW)
        .select(clean_text(_cell(SKU).getField("text")).alias("sku"), _number_cell_value(_cell(PRICE)).alias("price"))
        .filter(F.col("sku").isNotNull() & F.col("price").isNotNull())
    )
    per_price = priced.groupBy("sku", "price").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_price.groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("n_prices"),
            F.min("price").cast("decimal(38,6)").alias("min_price"),
            F.max("price").cast("decimal(38,6)").alias("max_price"),
            F.sum("n").alias("n_rows"),
        )
        .filter(F.col("n_prices") >= 2)
    )


def merge_candidates(catalog_sheet: DataFrame) -> DataFrame:
    """Per export row with a SKU: the values a master row would take from it."""
    return (
        catalog_sheet.filter(F.col("source_row") != HEADER_ROW)
        .select(
            clean_text(_cell(SKU).getField("text")).alias("sku"),
            "export_file",
            "source_row",
            clean_text(_cell(NAME).getField("text")).alias("name"),
            clean_text(_cell(CATEGORY).getField("text")).alias("category"),
            _number_cell_value(_cell(PRICE)).cast(DECIMAL).alias("price"),
            _number_cell_value(_cell(QUANTITY)).cast(DECIMAL).alias("quantity"),
        )
        .filter(F.col("sku").isNotNull())
    )


def merge_catalog_exports(catalog_sheet: DataFrame, master: DataFrame | None = None) -> DataFrame:
    """Master rows keyed by SKU; the greatest (export_file, source_row) wins.

    With an existing ``master`` the result is its upsert with the new exports:
    a master row is replaced when a newer candidate for its SKU arrives.
    """
    candidates = merge_candidates(catalog_sheet)
    if master is not None:
        candidates = candidates.unionByName(master.select(*candidates.columns))
    winner = F.max_by(
        F.struct("export_file", "source_row", "name", "category", "price", "quantity"),
        F.struct("export_file", "source_row"),
    )
    return candidates.groupBy("sku").agg(winner.alias("w")).select("sku", "w.*")


def stock_value_by_category(catalog_sheet: DataFrame) -> DataFrame:
    """Rows, total quantity and price x quantity per export file and category."""
    rows = audited_rows(catalog_sheet)
    qty = _number_cell_value(_cell(QUANTITY)).cast("double")
    price = _number_cell_value(_cell(PRICE)).cast("double")
    return (
        rows.select(
            "export_file",
            clean_text(_cell(CATEGORY).getField("text")).alias("category"),
            qty.alias("q"),
            (price * qty).alias("v"),
        )
        .groupBy("export_file", "category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("q"), F.lit(0.0)).alias("quantity_total"),
            F.coalesce(F.sum("v"), F.lit(0.0)).alias("value_total"),
        )
    )
