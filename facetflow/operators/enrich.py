"""Completing products: category, display name, SKU, and the catalog projection.

Everything here is a per-row projection of built-in expressions; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetflow.functions.text import blank_to_null, has_text, name_style, normalize_size, sku_style
from facetflow.operators.codes import type_label

# Catalog category of each fixation.
CATEGORY_BY_FIXATION = {
    "hot": "Стразы горячей фиксации",
    "non": "Стразы холодной фиксации",
    "sew": "Пришивные стразы",
}


def category_label(fixation: Column) -> Column:
    out = F.lit(None).cast("string")
    for fix, label in reversed(list(CATEGORY_BY_FIXATION.items())):
        out = F.when(fixation == fix, F.lit(label)).otherwise(out)
    return out


def label_fixation(products: DataFrame) -> DataFrame:
    """Adds category and type labels for each product's fixation."""
    return products.withColumn("category", category_label(F.col("fixation"))).withColumn(
        "type", type_label(F.col("fixation"))
    )


def _present(c: Column) -> Column:
    """A non-NULL, non-empty string (whitespace counts as present)."""
    return c.isNotNull() & (c != "")


def _styled_or_blank(styled: Column) -> Column:
    return F.coalesce(styled, F.lit(""))


def name_column(styled_color: Column | None = None) -> Column:
    """Name-style color (``styled_color``, if known already), plus a space and the name-style shape for sew-on stones."""
    color, shape = F.col("color"), F.col("shape")
    styled = _styled_or_blank(name_style(color) if styled_color is None else styled_color)
    sew = F.col("fixation") == "sew"
    sew_name = F.when(
        _present(color) & _present(shape),
        F.concat(styled, F.lit(" "), _styled_or_blank(name_style(shape))),
    )
    other_name = F.when(_present(color), styled)
    return F.when(sew, sew_name).otherwise(other_name)


def build_name(products: DataFrame) -> DataFrame:
    return products.withColumn("name", name_column())


def sku_column(color_in_name: Column | None = None, color_in_sku: Column | None = None) -> Column:
    """A supplied non-blank SKU, else one built from the product's parts.

    Sew-on SKUs write the color in name style, others in SKU style; both can be given.
    """
    color, shape, size, code = F.col("color"), F.col("shape"), F.col("size"), F.col("color_code")
    cut, fixation = F.col("cut"), F.col("fixation")
    sew = fixation == "sew"
    sew_sku = F.when(
        _present(color) & _present(shape) & _present(size) & _present(code),
        F.concat_ws(
            "/",
            F.lit("K9"),
            _styled_or_blank(name_style(color) if color_in_name is None else color_in_name),
            _styled_or_blank(sku_style(shape)),
            normalize_size(size),
            code,
        ),
    )
    other_sku = F.when(
        _present(cut) & _present(color) & _present(size) & code.isNotNull() & _present(fixation),
        F.concat_ws(
            "/",
            cut,
            _styled_or_blank(sku_style(color) if color_in_sku is None else color_in_sku),
            size,
            F.when(fixation == "hot", F.lit("Hot")).otherwise(F.lit("Non")),
            code,
        ),
    )
    return F.when(has_text(F.col("sku")), F.col("sku")).when(sew, sew_sku).otherwise(other_sku)


def build_sku(products: DataFrame) -> DataFrame:
    """Adds the final sku; expects color_code already resolved."""
    return products.withColumn("sku", sku_column())


ENRICHED_COLUMNS = [
    "file_id",
    "source_file",
    "sheet_index",
    "source_sheet",
    "source_row",
    "parser_name",
    "price",
    "quantity",
    "color",
    "size",
    "sku",
    "name",
    "category",
    "color_code",
    "shape",
    "fixation",
    "cut",
]


def enrich(resolved: DataFrame) -> DataFrame:
    """Category, name and SKU for products whose color_code is already resolved.

    Products from codes.with_lookups bring their color as names and SKUs write it.
    """
    styled = "color_in_name" in resolved.columns
    in_name, in_sku = (F.col("color_in_name"), F.col("color_in_sku")) if styled else (None, None)
    return resolved.select(
        *[c for c in resolved.columns if c not in ("sku", "name", "category", "color_in_name", "color_in_sku")],
        sku_column(in_name, in_sku).alias("sku"),
        name_column(in_name).alias("name"),
        category_label(F.col("fixation")).alias("category"),
    )


def ceil_price(price: Column) -> Column:
    """Smallest whole number not below the exact price; NULL stays NULL."""
    return F.ceil(price).cast("long")


CATALOG_COLUMNS = ["sku", "name", "price", "quantity", "category", "color", "size", "shape", "fixation", "cut"]
# Catalog headers, in column order: sku, name, price, quantity, category,
# color, size, shape, fixation, cut.
CATALOG_HEADERS = [
    "Артикул",
    "Наименование",
    "Цена",
    "Количество",
    "Категория",
    "Цвет",
    "Размер",
    "Форма",
    "Фиксация",
    "Грани",
]


def catalog_columns() -> list[Column]:
    """The ten catalog columns of an enriched product."""
    code = F.col("color_code")
    fixation = F.col("fixation")
    return [
        blank_to_null(F.col("sku")).alias("sku"),
        blank_to_null(F.col("name")).alias("name"),
        ceil_price(F.col("price")).alias("price"),
        F.col("quantity").alias("quantity"),
        blank_to_null(F.col("category")).alias("category"),
        F.when(_present(code), code).otherwise(blank_to_null(F.col("color"))).alias("color"),
        blank_to_null(F.col("size")).alias("size"),
        blank_to_null(F.col("shape")).alias("shape"),
        F.when(fixation == "hot", F.lit("Hot"))
        .when(fixation == "non", F.lit("Non"))
        .when(fixation == "sew", F.lit("K9"))
        .otherwise(blank_to_null(fixation))
        .alias("fixation"),
        blank_to_null(F.col("cut")).alias("cut"),
    ]


def project_catalog(enriched: DataFrame) -> DataFrame:
    """Product key plus the ten catalog columns."""
    return enriched.select("file_id", "sheet_index", "source_row", *catalog_columns())
