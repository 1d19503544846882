"""Price lists over time: which are current, what changed between them, and which gave nothing.

A price list is a landed workbook with a layout, or the part of a consolidated
workbook that is mapped to such a name. Lists of one supplier and kind replace
each other. Every step works on one row for each list, or on products grouped
by SKU, so only narrow rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetflow.functions.keys import color_keys
from facetflow.functions.text import DECIMAL, DECIMAL_ADD, clean_text, code_display
from facetflow.operators.inbox import price_list_kind, supplier_of
from facetflow.operators.layouts import fitting_rows
from facetflow.operators.routing import CONSOLIDATED_PREFIX, parser_for

LIST_KEY = ["file_id", "source_file"]
# Order in which lists of one supplier and kind follow each other.
LIST_ORDER = ["modified_at", "landed_at", "file_id", "source_file"]


def price_lists(price_files: DataFrame, sheet_rows: DataFrame, sheet_titles: DataFrame) -> DataFrame:
    """One row per readable price list with a layout, with supplier, kind and times.

    ``source_file`` is the list's own name: the mapped name for a sheet of a
    consolidated workbook, whose other sheets are no price lists.
    """
    readable = price_files.filter(F.col("read_error").isNull())
    consolidated = F.col("source_file").startswith(CONSOLIDATED_PREFIX)
    sheets = sheet_rows.filter(consolidated).select("file_id", "source_sheet").distinct()
    mapped = sheets.join(sheet_titles, "source_sheet").select("file_id", F.col("target_file").alias("source_file")).distinct()
    lists = readable.filter(~consolidated).unionByName(
        readable.filter(consolidated).drop("source_file").join(mapped, "file_id")
    )
    return lists.filter(parser_for(F.col("source_file")).isNotNull()).select(
        *LIST_KEY,
        supplier_of(F.col("path")).alias("supplier"),
        price_list_kind(F.col("source_file")).alias("kind"),
        "modified_at",
        "landed_at",
    )


def newest_lists(lists: DataFrame) -> DataFrame:
    """The last list of each supplier and kind, whether it has products or not."""
    newest = F.max_by(F.struct(*LIST_KEY), F.struct(*LIST_ORDER)).alias("newest")
    return lists.groupBy("supplier", "kind").agg(newest).select("supplier", "kind", "newest.*")


def _difference(a: Column, b: Column) -> Column:
    """a - b with all 18 decimal places, which Spark keeps for operands of 37 digits."""
    return F.coalesce(a.try_cast(DECIMAL_ADD) - b.try_cast(DECIMAL_ADD), a - b).cast(DECIMAL)


def price_history(products: DataFrame, lists: DataFrame) -> DataFrame:
    """How each SKU's price moved from list to list of one supplier and kind.

    One row per list and SKU that it prices, next to the nearest earlier list
    that prices it too. Files that land late take their place by the time they
    were modified.
    """
    priced = products.select(*LIST_KEY, clean_text("sku").alias("sku"), "price").filter("sku is not null and price is not null")
    per_list = priced.groupBy(*LIST_KEY, "sku").agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    before = Window.partitionBy("supplier", "kind", "sku").orderBy(*LIST_ORDER)
    earlier = {f"previous_{c}": F.lag(c).over(before) for c in ("file_id", "min_price", "max_price")}
    return per_list.join(lists, LIST_KEY).withColumns(earlier).select(
        "supplier",
        "kind",
        "sku",
        "file_id",
        F.col("source_file").alias("list_file"),
        "modified_at",
        "min_price",
        "max_price",
        *earlier,
        _difference(F.col("min_price"), F.col("previous_min_price")).alias("change"),
    )


def offer_periods(history: DataFrame, lists: DataFrame) -> DataFrame:
    """From when to when each SKU was offered at the same price (see price_history).

    A list is valid until the next one of its supplier and kind. Successive lists with the
    same two prices make one period; a list without the SKU, or with another price,
    ends it. ``valid_to`` is NULL for what the newest list offers.
    """
    following = Window.partitionBy("supplier", "kind").orderBy(*LIST_ORDER)
    numbered = lists.select(*LIST_KEY, F.row_number().over(following).alias("n"), F.lead("modified_at").over(following).alias("until"))
    offers = history.withColumnRenamed("list_file", "source_file").join(numbered, LIST_KEY)
    prices, successive = F.struct("min_price", "max_price"), Window.partitionBy("supplier", "kind", "sku").orderBy("n")
    same = (F.lag("n").over(successive) == F.col("n") - 1) & (F.lag(prices).over(successive) == prices)
    begins = F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1)
    runs = offers.withColumn("begins", begins).withColumn("run", F.sum("begins").over(successive))
    first = F.min_by(F.struct("file_id", F.col("source_file").alias("list_file"), "min_price", "max_price", F.col("modified_at").alias("valid_from")), "n")
    periods = runs.groupBy("supplier", "kind", "sku", "run").agg(
        first.alias("first"), F.max_by("until", "n").alias("valid_to"), F.count(F.lit(1)).alias("lists")
    )
    return periods.select("supplier", "kind", "sku", "first.*", "valid_to", "lists")


def stock_differences(products: DataFrame) -> DataFrame:
    """Products whose stated quantity isn't what was received minus what was sold.

    Those without a quantity, or whose received or sold cell gives no number, can't be checked.
    """
    expected = _difference(F.col("received"), F.col("sold"))
    return products.withColumn("difference", _difference(F.col("quantity"), expected)).filter("difference <> 0")


def _article_key(text: Column) -> Column:
    """Articles and SKUs compare without case, and with their code as the dictionary shows it."""
    last = F.regexp_extract(text, r"([^/]*)$", 1)
    start = F.regexp_extract(text, r"(?s)^(.*/)", 1)
    return color_keys(F.when(text.contains("/"), F.concat(start, F.coalesce(code_display(last), last))).otherwise(text)).getField("simple_key")


def stock_feed(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Price and stock of every article in the dictionary; articles that nobody offers have no stock.

    Offers with a negative price or quantity don't count. Of articles that compare equal only the last entry stays,
    and of several offers the last one's price.
    """
    articles = entries.filter("article is not null").select("article", "entry_order", _article_key(F.col("article")).alias("key"))
    articles = articles.groupBy("key").agg(F.max_by("article", "entry_order").alias("article"))
    offers = catalog.withColumn("sku", clean_text("sku")).filter("sku is not null and coalesce(price, 0) >= 0 and coalesce(quantity, 0) >= 0")
    priced = F.when(F.col("price").isNotNull(), F.col("catalog_row"))
    by_sku = offers.groupBy("sku").agg(
        F.count(F.lit(1)).alias("offers"), F.sum("quantity").alias("quantity"), F.max(F.struct(priced.alias("row"), "price")).alias("last")
    )
    by_key = by_sku.withColumn("key", _article_key(F.col("sku"))).groupBy("key").agg(
        F.sum("offers").alias("offers"), F.sum("quantity").alias("quantity"), F.max("last").alias("last")
    )
    return articles.join(by_key, "key", "left").select(
        "article",
        F.coalesce("offers", F.lit(0)).cast("long").alias("offers"),
        F.col("last.price").alias("price"),
        F.coalesce("quantity", F.lit(0)).cast(DECIMAL).alias("quantity"),
    )


COMPARED = ["name", "price", "quantity", "category"]


def import_delta(catalog: DataFrame, exported: DataFrame) -> DataFrame:
    """SKUs that are new, changed or gone against what was exported before.

    ``exported`` is the SKU master (see audit.merge_catalog_exports). Where the
    catalog repeats a SKU its last row counts, as it would in the master.
    """
    values = F.struct(
        clean_text("name").alias("name"),
        F.col("price").cast(DECIMAL).alias("price"),
        F.col("quantity").cast(DECIMAL).alias("quantity"),
        clean_text("category").alias("category"),
    )
    keyed = catalog.withColumn("sku", clean_text("sku")).filter(F.col("sku").isNotNull())
    new = keyed.groupBy("sku").agg(F.max_by(values, "catalog_row").alias("new"))
    both = new.join(exported.select("sku", values.alias("old")), "sku", "full_outer")
    change = (
        F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").when(F.col("new") != F.col("old"), "changed")
    )
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "sku", "change", *[f"new.{c}" for c in COMPARED], *[F.col(f"old.{c}").alias(f"old_{c}") for c in COMPARED]
    )


REVIEWED = ["name", "price", "quantity", "category", "color", "size", "shape", "fixation", "cut"]


def duplicate_skus(catalog: DataFrame) -> DataFrame:
    """SKUs on several catalog rows, with the columns in which these rows differ.

    An empty ``differs`` means plain repeats. NULL counts as a value.
    """
    keyed = catalog.withColumn("sku", clean_text("sku")).filter(F.col("sku").isNotNull())

    def varies(c: str) -> Column:
        return (F.min(c) != F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1)

    return (
        keyed.groupBy("sku")
        .agg(
            F.sort_array(F.collect_list("catalog_row")).alias("catalog_rows"),
            F.sort_array(F.collect_set("supplier")).alias("suppliers"),
            F.array_compact(F.array(*[F.when(varies(c), F.lit(c)) for c in REVIEWED])).alias("differs"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast(DECIMAL).alias("quantity_total"),
        )
        .filter(F.size("catalog_rows") > 1)
    )


def skipped_files(
    price_files: DataFrame, sheet_rows: DataFrame, lists: DataFrame, failing_lists: DataFrame, products: DataFrame
) -> DataFrame:
    """Every landed file without products: why, and which layout its rows would fit.

    ``lists`` are all price lists, ``failing_lists`` those left out for a failing
    formula. Only rows of skipped files are decoded.
    """
    skipped = price_files.join(products.select("file_id").distinct(), "file_id", "left_anti")
    readable = skipped.filter(F.col("read_error").isNull()).select("file_id")
    fits = fitting_rows(sheet_rows.join(readable, "file_id", "left_semi"))
    known = lists.select("file_id").distinct().withColumn("_listed", F.lit(True))
    failing = failing_lists.select("file_id").distinct().withColumn("_failing", F.lit(True))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("faceted_rows", "sewon_rows")]
    return (
        skipped.join(known, "file_id", "left")
        .join(failing, "file_id", "left")
        .join(fits, "file_id", "left")
        .select(
            "file_id",
            "source_file",
            F.when(F.col("read_error").isNotNull(), "unreadable")
            .when(F.col("_failing"), "failing_formula")
            .when(F.col("_listed").isNull(), "unrouted")
            .otherwise("no_products")
            .alias("reason"),
            F.col("read_error").alias("error"),
            *counts,
        )
        .withColumn("fits", F.expr("case when faceted_rows > sewon_rows then 'cut' when sewon_rows > faceted_rows then 'k9' end"))
    )
