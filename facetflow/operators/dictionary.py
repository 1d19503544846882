"""The versioned color dictionary: loading, lookups, codes and history.

The dictionary workbook keeps every generation as a full snapshot. Columns are
found by header name on each sheet's first non-empty row. Two lookups are
derived from the newest generation: by the simple key (stripped, case-folded)
and by the normalized key (NFKC, collapsed whitespace, case-folded). The last
entry of a key wins, across sheets.

The dictionary is a curated table whose size does not grow with the price
lists, but nothing here gathers it on the driver: headers are located with a
per-sheet aggregate and rows are numbered with a window per generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetflow.functions.keys import color_keys
from facetflow.functions.text import clean_text, code_display, code_number, has_text

# Header names, as written in the dictionary workbook, for each entry field.
# Color and color code also appear mis-decoded from CP1251 in old sheets.
HEADER_NAMES: dict[str, tuple[str, ...]] = {
    "article": ("Артикул WB/Ozon", "Артикул WB и Ozon"),
    "cut": ("Грани",),
    "color": ("Цвет", "Р¦РІРµС‚"),
    "size": ("Размер",),
    "type": ("Тип",),
    "color_code": ("Артикул цвета", "РђСЂС‚РёРєСѓР» С†РІРµС‚Р°"),
}
ENTRY_FIELDS = ["article", "cut", "color", "size", "type", "color_code"]
SHEET = ["generation", "sheet_index"]

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("generation", T.IntegerType()),
        T.StructField("entry_order", T.LongType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("source_row", T.IntegerType()),
    ]
    + [T.StructField(f, T.StringType()) for f in ENTRY_FIELDS]
)


def _cell_value(cell: Column) -> Column:
    """A dictionary cell's value: its text, or a formula's cached value; stripped."""
    raw = F.when(cell.getField("kind") == "formula", cell.getField("cached")).otherwise(cell.getField("text"))
    return clean_text(raw)


def load_dictionary(color_book: DataFrame) -> DataFrame:
    """Typed entries of every generation; ``color_book`` holds one copy per row."""
    has_value = F.exists(F.col("cells"), lambda c: c.isNotNull() & has_text(c.getField("text")))
    header_rows = (
        color_book.filter(has_value).groupBy(*SHEET).agg(F.min("source_row").alias("header_row"))
    )
    headers = color_book.join(header_rows, SHEET).filter(F.col("source_row") == F.col("header_row"))
    labelled = headers.select(
        *SHEET, "header_row", F.posexplode_outer("cells").alias("pos", "cell")
    ).select(*SHEET, "header_row", "pos", clean_text(F.col("cell").getField("text")).alias("label"))
    aggs = [
        F.max(F.when(F.col("label").isin(*names), F.col("pos"))).alias(f"{field}_pos")
        for field, names in HEADER_NAMES.items()
    ]
    layout = labelled.groupBy(*SHEET, "header_row").agg(*aggs).filter(
        F.col("color_pos").isNotNull() & F.col("color_code_pos").isNotNull()
    )
    body = color_book.join(layout, SHEET).filter(F.col("source_row") > F.col("header_row"))
    values = body.select(
        *SHEET,
        "source_row",
        *[
            F.when(F.col(f"{f}_pos").isNotNull(), _cell_value(F.get(F.col("cells"), F.col(f"{f}_pos")))).alias(f)
            for f in ENTRY_FIELDS
        ],
    ).filter(F.col("color").isNotNull() & F.col("color_code").isNotNull())
    order = Window.partitionBy("generation").orderBy("sheet_index", "source_row")
    return values.select(
        "generation",
        F.row_number().over(order).cast("long").alias("entry_order"),
        "sheet_index",
        "source_row",
        *ENTRY_FIELDS,
    )


def latest_generation_number(entries_or_book: DataFrame) -> DataFrame:
    """One row (generation) with the greatest generation present."""
    return entries_or_book.agg(F.max("generation").alias("generation"))


def read_latest_generation(color_book: DataFrame) -> DataFrame:
    """Entries of the numerically highest generation present in the book."""
    latest = latest_generation_number(color_book)
    return load_dictionary(color_book.join(F.broadcast(latest), "generation"))


def keyed_entries(entries: DataFrame) -> DataFrame:
    """Entries with both lookup keys of their color."""
    return entries.withColumn("_keys", color_keys(F.col("color"))).select(
        "*", F.col("_keys.simple_key").alias("simple_key"), F.col("_keys.normalized_key").alias("normalized_key")
    ).drop("_keys")


def absent_entries(current: DataFrame, new_entries: DataFrame) -> DataFrame:
    """The new entries whose normalized color no current entry has."""
    return new_entries.join(keyed_entries(current).select("normalized_key"), "normalized_key", "left_anti")


def last_entry_order(entries: DataFrame) -> int:
    return entries.agg(F.coalesce(F.max("entry_order"), F.lit(0))).first()[0]


def next_snapshot(current: DataFrame, added: DataFrame, generation: int, after: int) -> DataFrame:
    """A whole generation: the current entries, then the added ones from entry_order ``after`` + 1 on."""
    appended = added.select(
        F.lit(generation).alias("generation"),
        (F.lit(after) + F.col("first_rank")).cast("long").alias("entry_order"),
        F.lit(None).cast("int").alias("sheet_index"),
        F.lit(None).cast("int").alias("source_row"),
        *ENTRY_FIELDS,
    )
    kept = current.select(F.lit(generation).alias("generation"), *appended.columns[1:])
    return kept.unionByName(appended)


def latest_per_key(entries: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(level, key) -> color_code of the entry with the greatest entry_order.

    ``by`` adds grouping columns (such as generation) for per-snapshot lookups.
    """
    by = by or []
    keyed = keyed_entries(entries)
    levels = keyed.select(
        *by,
        "entry_order",
        "color_code",
        F.inline(
            F.array(
                F.struct(F.lit("simple").alias("level"), F.col("simple_key").alias("key")),
                F.struct(F.lit("normalized").alias("level"), F.col("normalized_key").alias("key")),
            )
        ),
    ).filter(F.col("key").isNotNull())
    return levels.groupBy(*by, "level", "key").agg(
        F.max_by("color_code", "entry_order").alias("color_code"), F.max("entry_order").alias("entry_order")
    )


def parse_codes(entries: DataFrame) -> DataFrame:
    """Each distinct code with its number, padded display form and variant flag."""
    codes = entries.select("color_code").distinct()
    return codes.select(
        "color_code",
        code_number(F.col("color_code")).alias("number"),
        code_display(F.col("color_code")).alias("display"),
        F.col("color_code").endswith("+").alias("is_variant"),
    )


def code_collisions(entries: DataFrame) -> DataFrame:
    """Display codes held by two or more normalized keys of the newest lookup."""
    norm = latest_per_key(entries).filter(F.col("level") == "normalized")
    return (
        norm.select(code_display(F.col("color_code")).alias("code"), "key")
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n_keys"), F.sort_array(F.collect_list("key")).alias("colors"))
        .filter(F.col("n_keys") >= 2)
    )


def _generation_lookups(all_entries: DataFrame) -> DataFrame:
    return (
        latest_per_key(all_entries, by=["generation"])
        .filter(F.col("level") == "normalized")
        .select("generation", "key", "color_code")
    )


def dictionary_generation_diff(all_entries: DataFrame, color_book: DataFrame) -> DataFrame:
    """Keys added, removed or re-coded between each generation and the one before."""
    gens = color_book.select("generation").distinct()
    pairs = gens.select(
        "generation", F.lag("generation").over(Window.orderBy("generation")).alias("previous")
    ).filter(F.col("previous").isNotNull())
    lk = _generation_lookups(all_entries)
    new = lk.join(F.broadcast(pairs), "generation").select(
        "generation", "previous", "key", F.col("color_code").alias("new_code")
    )
    old = (
        lk.withColumnRenamed("generation", "previous")
        .join(F.broadcast(pairs), "previous")
        .select("generation", "previous", "key", F.col("color_code").alias("old_code"))
    )
    both = new.join(old, ["generation", "previous", "key"], "full_outer")
    return both.select(
        "generation",
        "previous",
        "key",
        F.when(F.col("old_code").isNull(), F.lit("added"))
        .when(F.col("new_code").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
        .alias("change"),
        "old_code",
        "new_code",
    ).filter(
        F.col("old_code").isNull() | F.col("new_code").isNull() | (F.col("old_code") != F.col("new_code"))
    )


def dictionary_color_history(all_entries: DataFrame) -> DataFrame:
    """Per normalized key: generations holding it and the distinct codes it had."""
    lk = _generation_lookups(all_entries)
    return lk.groupBy("key").agg(
        F.min("generation").alias("first_generation"),
        F.max("generation").alias("last_generation"),
        F.count(F.lit(1)).alias("generations"),
        F.sort_array(F.collect_set("color_code")).alias("codes"),
    ).withColumn("changed", F.size("codes") > 1)
