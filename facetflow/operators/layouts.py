"""Price-list layouts: from raw sheet rows to product records.

Two layouts exist. The faceted one (file names with '12cut' or '16cut') is
8 columns wide (color, size, pack, price, received, sold, stock, code), or 9
wide with an extra SKU column. The sew-on one (file stem starting 'k9') is
9 wide (color, shape, size, price, pack, received, sold, stock, note).
Colors, codes and shapes are written once per group and blank below, so they
are carried down the kept rows of each sheet.

Plan shape: every per-row value is a built-in expression over the ``cells``
array, so the wide array never crosses a shuffle. The first shuffle is the
fill-down window, partitioned by sheet and block of row numbers, so a window
partition is bounded however long a sheet is. The same window removes
re-delivered row copies. Rows of files that couldn't be read go last, from the
narrow products.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetflow.functions.arithmetic import with_arithmetic_values
from facetflow.functions.formulas import additive_value, additive_values
from facetflow.functions.text import (
    DECIMAL,
    cell_number,
    clean_text,
    computed_once,
    is_formula,
    normalize_size,
    strip_ws,
)
from facetflow.operators.common import written_stage
from facetflow.operators.routing import FACETED, SEWON, lowered_parser

ROW_KEY = ["file_id", "sheet_index", "source_row"]
SHEET = ["file_id", "sheet_index"]
# Row numbers of a sheet that one task fills down.
BLOCK_ROWS = 65_536

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("source_sheet", T.StringType()),
        T.StructField("source_row", T.IntegerType()),
        T.StructField("parser_name", T.StringType()),
        T.StructField("price", DECIMAL),
        T.StructField("quantity", DECIMAL),
        T.StructField("color", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("color_code", T.StringType()),
        T.StructField("shape", T.StringType()),
        T.StructField("fixation", T.StringType()),
        T.StructField("cut", T.StringType()),
    ]
)
PRODUCT_COLUMNS = [f.name for f in PRODUCT_SCHEMA.fields]


@dataclass(frozen=True)
class FacetedColumns:
    """Zero-based column positions of a faceted price list."""

    color: int = 0
    size: int = 1
    price: int = 3
    received: int = 4
    sold: int = 5
    quantity: int = 6
    # The last two hold code and SKU; rows of up to `plain_width` cells have no SKU.
    first_tail: int = 7
    second_tail: int = 8
    plain_width: int = 8


@dataclass(frozen=True)
class SewonColumns:
    """Zero-based column positions of a sew-on price list."""

    color: int = 0
    shape: int = 1
    size: int = 2
    price: int = 3
    received: int = 5
    sold: int = 6
    quantity: int = 7


FACETED_COLUMNS, SEWON_COLUMNS = FacetedColumns(), SewonColumns()
# A sew-on size such as '10MM', '12 mm' or '6,5MM' (Unicode digits and spaces).
SEWON_SIZE_PATTERN = r"(?iU)^\d+(?:[.,]\d+)?\s*MM$"


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def _text(i: int) -> Column:
    return _cell(i).getField("text")


def routed_rows(sheet_rows: DataFrame, layouts: Sequence[str] = (FACETED, SEWON)) -> DataFrame:
    """Sheet rows routed to one of ``layouts``, with the tags of their file's name.

    Each row is routed by its own file name, so sheets split off a consolidated
    workbook count as the price lists they are named after.

    Adds parser_name, and the cut and fixation that faceted file names carry.
    Re-delivered copies and rows of unreadable files are still present; callers
    remove both after narrowing the rows.
    """
    name = F.col("_name")
    faceted = F.col("parser_name") == FACETED
    rows = computed_once(sheet_rows, {"_name": F.lower("source_file")}).withColumn("parser_name", lowered_parser(name))
    return rows.filter(F.col("parser_name").isin(*layouts)).withColumns(
        {
            "_tag_cut": F.when(faceted, F.when(name.contains("12cut"), "12cut").otherwise("16cut")),
            "_tag_fixation": F.when(faceted, F.when(name.contains("hot"), "hot").otherwise("non")),
        }
    ).drop("_name")


def of_readable_files(rows: DataFrame, price_files: DataFrame) -> DataFrame:
    """The rows whose file is in ``price_files`` and could be read.

    Meant for rows that are narrow already. An inner join, as Spark moves a semi
    join down to the scan, where it would have to shuffle the cells.
    """
    readable = price_files.filter(F.col("read_error").isNull()).select("file_id").distinct()
    return rows.join(readable, "file_id").select(rows.columns)


# --- faceted -----------------------------------------------------------------


def faceted_values(df: DataFrame, at: FacetedColumns = FACETED_COLUMNS, stock: bool = False) -> DataFrame:
    """Adds price, quantity and size_text, resolving additive formulas in place.

    ``stock`` adds received and sold as well, read the same way.
    """
    read = {"price": at.price, "quantity": at.quantity} | ({"received": at.received, "sold": at.sold} if stock else {})

    every = additive_values(F.col("cells"))

    def value(i: int) -> Column:
        c = _cell(i)
        return F.when(F.coalesce(is_formula(c), F.lit(False)), additive_value(F.col("cells"), i, every)).otherwise(cell_number(c))

    values = {name: value(i).cast(DECIMAL) for name, i in read.items()}
    return computed_once(df, values | {"size_text": clean_text(_text(at.size))})


def filter_faceted_rows(df: DataFrame, at: FacetedColumns = FACETED_COLUMNS, stock: bool = False) -> DataFrame:
    """Rows with a size, a numeric price and a numeric quantity (see faceted_values)."""
    return faceted_values(df, at, stock).filter(
        F.col("size_text").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull()
    )


def resolve_tail_columns(df: DataFrame, at: FacetedColumns = FACETED_COLUMNS) -> DataFrame:
    """Adds tail_code and tail_sku from the last two columns of a kept faceted row.

    Size 'mix' (any case): code first, SKU second. Otherwise an 8-wide row has
    only a code; a wider row holds the SKU first and the code second. Width
    counts trailing empty cells.
    """
    is_mix = F.lower(F.col("size_text")) == "mix"
    narrow = F.size(F.col("cells")) <= at.plain_width
    first = clean_text(_text(at.first_tail))
    second = clean_text(_text(at.second_tail))
    return df.select(
        "*",
        F.when(is_mix | narrow, first).otherwise(second).alias("tail_code"),
        F.when(is_mix, second).when(narrow, F.lit(None).cast("string")).otherwise(first).alias("tail_sku"),
    )


def _stock_columns(at: FacetedColumns | SewonColumns) -> list[Column]:
    """received and sold; a sold cell without text is 0, one that gives no number is NULL."""
    sold = F.when(clean_text(_text(at.sold)).isNull(), F.lit(0)).otherwise(F.col("sold"))
    return [F.col("received"), sold.cast(DECIMAL).alias("sold")]


def _faceted_narrow(df: DataFrame, at: FacetedColumns = FACETED_COLUMNS, stock: bool = False) -> DataFrame:
    kept = resolve_tail_columns(filter_faceted_rows(df, at, stock), at)
    return kept.select(
        "file_id",
        "source_file",
        "sheet_index",
        "source_sheet",
        "source_row",
        F.lit(FACETED).alias("parser_name"),
        "price",
        "quantity",
        clean_text(_text(at.color)).alias("_carry_color"),
        F.col("size_text").alias("size"),
        F.col("tail_sku").alias("sku"),
        F.col("tail_code").alias("_carry_code"),
        F.lit(None).cast("string").alias("_carry_shape"),
        F.col("_tag_fixation").alias("fixation"),
        F.col("_tag_cut").alias("cut"),
        F.lit(False).alias("formula_fails"),
        *(_stock_columns(at) if stock else []),
    )


# --- sew-on ------------------------------------------------------------------


def is_sewon_size(cell: Column) -> Column:
    text = cell.getField("text")
    return (cell.getField("kind") == "text") & (text.contains("*") | strip_ws(text).rlike(SEWON_SIZE_PATTERN))


def filter_sewon_rows(df: DataFrame, at: SewonColumns = SEWON_COLUMNS) -> DataFrame:
    """Rows whose size cell reads like a size: contains '*' or looks like '10MM'."""
    return df.filter(F.coalesce(is_sewon_size(_cell(at.size)), F.lit(False))).withColumn("size_raw", _text(at.size))


def sewon_values(df: DataFrame, at: SewonColumns = SEWON_COLUMNS, stock: bool = False) -> DataFrame:
    """Adds price, quantity and whether one of their formulas fails (arithmetic dialect).

    ``stock`` adds received and sold as well, read the same way.
    """
    read = {"price": at.price, "quantity": at.quantity} | ({"received": at.received, "sold": at.sold} if stock else {})
    positions = list(read.values())
    df = with_arithmetic_values(df, positions)

    def value(k: int, i: int) -> Column:
        c = _cell(i)
        return F.when(F.coalesce(is_formula(c), F.lit(False)), F.get("formula_values", F.lit(k))).otherwise(cell_number(c))

    fails = F.coalesce(F.get("_fails", F.lit(0)), F.lit(False)) | F.coalesce(F.get("_fails", F.lit(1)), F.lit(False))
    values = {name: value(k, i).cast(DECIMAL) for k, (name, i) in enumerate(read.items())}
    return computed_once(df.withColumnRenamed("formula_fails", "_fails"), values | {"formula_fails": fails}).drop("formula_values", "_fails")


def _sewon_narrow(df: DataFrame, at: SewonColumns = SEWON_COLUMNS, stock: bool = False) -> DataFrame:
    kept = sewon_values(filter_sewon_rows(df, at), at, stock)
    return kept.select(
        "file_id",
        "source_file",
        "sheet_index",
        "source_sheet",
        "source_row",
        F.lit(SEWON).alias("parser_name"),
        "price",
        "quantity",
        _text(at.color).alias("_carry_color"),
        normalize_size(F.col("size_raw")).alias("size"),
        F.lit(None).cast("string").alias("sku"),
        F.lit(None).cast("string").alias("_carry_code"),
        _text(at.shape).alias("_carry_shape"),
        F.lit("sew").alias("fixation"),
        F.lit(None).cast("string").alias("cut"),
        "formula_fails",
        *(_stock_columns(at) if stock else []),
    )


def fitting_rows(sheet_rows: DataFrame) -> DataFrame:
    """Per file, how many distinct rows each layout would keep, whatever the file's name."""
    as_faceted = F.col("size_text").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull()
    as_sewon = F.coalesce(is_sewon_size(_cell(SEWON_COLUMNS.size)), F.lit(False))
    fits = faceted_values(sheet_rows).select(*ROW_KEY, as_faceted.alias("_faceted"), as_sewon.alias("_sewon"))
    return (
        fits.filter("_faceted or _sewon")
        .dropDuplicates(ROW_KEY)
        .groupBy("file_id")
        .agg(F.count_if("_faceted").alias("faceted_rows"), F.count_if("_sewon").alias("sewon_rows"))
    )


# --- carrying values down ----------------------------------------------------


def fill_down(df: DataFrame, columns: dict[str, str], partition=SHEET, order: str = "source_row") -> DataFrame:
    """Carry each column's last non-NULL value down, independently per column.

    ``columns`` maps output name to input column. Values never cross a
    partition boundary (file and sheet by default).
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("*", *[F.last(F.col(src), ignorenulls=True).over(w).alias(dst) for dst, src in columns.items()])


def carry_down_sheets(rows: DataFrame, columns: dict[str, str], price_files: DataFrame | None = None) -> DataFrame:
    """fill_down over whole sheets of any length, without re-delivered copies; written once.

    A sheet is filled in blocks of ``BLOCK_ROWS`` row numbers, so a very long one
    is shared by many tasks. What the blocks above end with, a few rows for each
    long sheet, then fills the rows that a block begins without a value.
    ``price_files`` leaves out the rows of unreadable files.
    """
    block = [*SHEET, "_block"]
    following = F.lead("source_row").over(Window.partitionBy(*block).orderBy("source_row"))
    rows = rows.withColumn("_block", F.floor(F.col("source_row") / BLOCK_ROWS))
    filled = fill_down(rows, columns, block).withColumn("_next", following).drop(*columns.values())
    filled = filled.filter(F.col("_next").isNull() | (F.col("_next") != F.col("source_row")))
    filled = written_stage(filled if price_files is None else of_readable_files(filled, price_files))
    earlier = Window.partitionBy(*SHEET).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    above = {f"_above_{c}": F.last(c, ignorenulls=True).over(earlier) for c in columns}
    ends = filled.filter(F.col("_next").isNull()).select(*block, *[c.alias(name) for name, c in above.items()])
    ends = written_stage(ends.filter(F.coalesce(*above).isNotNull()))
    return filled.join(ends, block, "left").withColumns({c: F.coalesce(c, f"_above_{c}") for c in columns}).drop("_block", "_next", *above)


def _carry_and_finish(narrow: DataFrame, more: Sequence[str] = (), price_files: DataFrame | None = None) -> DataFrame:
    carried = carry_down_sheets(narrow, {"color": "_carry_color", "color_code": "_carry_code", "shape": "_carry_shape"}, price_files)
    # Faceted rows still without a color are not products.
    carried = carried.filter((F.col("parser_name") != FACETED) | F.col("color").isNotNull())
    return carried.select(*PRODUCT_COLUMNS, *more)


def extract_faceted(price_files: DataFrame, sheet_rows: DataFrame, at: FacetedColumns = FACETED_COLUMNS) -> DataFrame:
    """Faceted products: kept rows with carried color and code, tags from the name."""
    return _carry_and_finish(_faceted_narrow(routed_rows(sheet_rows, [FACETED]), at), price_files=price_files)


def extract_sewon(price_files: DataFrame, sheet_rows: DataFrame, at: SewonColumns = SEWON_COLUMNS) -> DataFrame:
    """Sew-on products: kept rows with carried color and shape, formula values."""
    return _carry_and_finish(_sewon_narrow(routed_rows(sheet_rows, [SEWON]), at), price_files=price_files)


def extract_products(
    price_files: DataFrame,
    sheet_rows: DataFrame,
    keep_fails: bool = False,
    stock: bool = False,
    faceted_at: FacetedColumns = FACETED_COLUMNS,
    sewon_at: SewonColumns = SEWON_COLUMNS,
) -> DataFrame:
    """Products of both layouts.

    Equivalent to the faceted products followed by the sew-on products. Both
    layouts are narrowed separately, then share one fill-down window.
    ``keep_fails`` keeps a formula_fails flag (a formula divides by zero),
    ``stock`` the numbers received and sold.
    """
    rows = routed_rows(sheet_rows)
    faceted = _faceted_narrow(rows.filter(F.col("parser_name") == FACETED), faceted_at, stock)
    sewon = _sewon_narrow(rows.filter(F.col("parser_name") == SEWON), sewon_at, stock)
    more = [*(["formula_fails"] if keep_fails else []), *(["received", "sold"] if stock else [])]
    return _carry_and_finish(faceted.unionByName(sewon), more, price_files)


def extract_as(
    sheet_rows: DataFrame, layout: str, faceted_at: FacetedColumns = FACETED_COLUMNS, sewon_at: SewonColumns = SEWON_COLUMNS
) -> DataFrame:
    """Products of rows read in the given layout, whatever their file's name; keeps formula_fails.

    As no name tells them, faceted products have neither cut nor fixation.
    """
    unknown = F.lit(None).cast("string")
    rows = sheet_rows.withColumns({"_tag_cut": unknown, "_tag_fixation": unknown})
    narrow = _faceted_narrow(rows, faceted_at) if layout == FACETED else _sewon_narrow(rows, sewon_at)
    return _carry_and_finish(narrow, ["formula_fails"])


# --- user-supplied layouts ---------------------------------------------------

Layout = tuple[str, Callable[[Column], Column], Callable[[DataFrame], DataFrame]]


def apply_layouts(price_files: DataFrame, sheet_rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Send each readable file's rows through the first layout that accepts it.

    A layout is (name, predicate over the source_file column, extract), where
    extract turns that layout's rows (sheet_rows columns plus parser_name)
    into product rows. Results are concatenated by column name.
    """
    if not layouts:
        return sheet_rows.sparkSession.createDataFrame([], PRODUCT_SCHEMA)
    choice = F.lit(None).cast("string")
    for name, predicate, _ in reversed(layouts):
        choice = F.when(predicate(F.col("source_file")), F.lit(name)).otherwise(choice)
    rows = sheet_rows.withColumn("parser_name", choice)
    out = None
    for name, _, extract in layouts:
        part = extract(rows.filter(F.col("parser_name") == name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return of_readable_files(out, price_files)


def default_layouts() -> list[Layout]:
    """The two built-in layouts, as user-style layout entries."""
    from facetflow.operators.routing import is_faceted_name, is_sewon_name

    def faceted(rows: DataFrame) -> DataFrame:
        tagged = rows.withColumn("_lower", F.lower("source_file")).select(
            "*",
            F.when(F.col("_lower").contains("12cut"), "12cut").otherwise("16cut").alias("_tag_cut"),
            F.when(F.col("_lower").contains("hot"), "hot").otherwise("non").alias("_tag_fixation"),
        )
        return _carry_and_finish(_faceted_narrow(tagged))

    def sewon(rows: DataFrame) -> DataFrame:
        return _carry_and_finish(_sewon_narrow(rows))

    return [(FACETED, is_faceted_name, faceted), (SEWON, is_sewon_name, sewon)]
