"""Publishing the catalog: stable sort order, row numbers, and the written output.

The catalog order is a total order (category, raw color, shape, size, SKU with
NULL as '', then source position), so row numbers are assigned with a
distributed range sort: no task ever holds more than its range, even when one
category or color dominates the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.operators.common import global_row_number
from facetflow.operators.enrich import CATALOG_COLUMNS, CATALOG_HEADERS, ENRICHED_COLUMNS, catalog_columns
from facetflow.sources.versioned import latest_path, next_path

SORT_TEXT = ["category", "color", "shape", "size", "sku"]
SOURCE_ORDER = ["source_file", "file_id", "sheet_index", "source_row"]
# First catalog row below the header.
FIRST_ROW = 2
# Rows per written file: a workbook sheet holds 1,048,576 rows, one is the header.
MAX_ROWS_PER_FILE = 1_048_575


def number_catalog_rows(enriched: DataFrame, partitions: int | None = None) -> DataFrame:
    """Adds catalog_row: position in the catalog order, starting at 2.

    The result stays range-partitioned and sorted in catalog order, so it can
    be written in order without another shuffle.
    """
    order = [F.coalesce(F.col(c), F.lit("")) for c in SORT_TEXT] + [F.col(c) for c in SOURCE_ORDER]
    numbered = global_row_number(enriched, order, "_rank", partitions)
    return numbered.withColumn("catalog_row", (F.col("_rank") + (FIRST_ROW - 1)).cast("long")).drop("_rank")


def sort_catalog(enriched: DataFrame, partitions: int | None = None) -> DataFrame:
    """catalog_row and the ten catalog columns, in catalog order."""
    numbered = number_catalog_rows(enriched.select(*ENRICHED_COLUMNS), partitions)
    return numbered.select("catalog_row", *catalog_columns())


def write_catalog(sorted_catalog: DataFrame, root: str) -> str:
    """Write the catalog as a new version under ``root``; returns its path.

    Files are written in catalog order with the Russian headers as column
    names, typed (integer price, decimal quantity, text elsewhere), and roll
    over before a workbook's row limit. The previous version stays the
    current one until this write has committed.
    """
    spark = sorted_catalog.sparkSession
    _, path = next_path(spark, root, "version")
    renamed = sorted_catalog.select(
        "catalog_row", *[F.col(c).alias(h) for c, h in zip(CATALOG_COLUMNS, CATALOG_HEADERS)]
    )
    renamed.sortWithinPartitions("catalog_row").write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).mode(
        "errorifexists"
    ).parquet(path)
    return path


def write_csv(numbered: DataFrame, root: str) -> str:
    """Write the ten catalog columns as CSV files for import, as a new version; returns its path.

    ``numbered`` comes from number_catalog_rows or sort_catalog, whose partitions
    follow the catalog order: so do the files, by name. Each file begins with
    the headers; an empty catalog is one file with the headers alone. Numbers
    are written without exponent or trailing zeros.
    """
    _, path = next_path(numbered.sparkSession, root, "version")
    quantity = F.call_function("format_number", F.col("quantity"), F.lit("0.##################"))
    columns = [quantity if c == "quantity" else F.col(c) for c in CATALOG_COLUMNS]
    (
        numbered.sortWithinPartitions("catalog_row")
        .select(*[c.alias(h) for c, h in zip(columns, CATALOG_HEADERS)])
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .mode("errorifexists")
        .csv(path)
    )
    return path


def read_catalog(spark, root: str) -> DataFrame:
    """The current published catalog, with English column names."""
    path = latest_path(spark, root, "version")
    if path is None:
        raise FileNotFoundError(f"no committed catalog under {root}")
    df = spark.read.parquet(path)
    return df.select("catalog_row", *[F.col(h).alias(c) for c, h in zip(CATALOG_COLUMNS, CATALOG_HEADERS)])
