"""Declared schemas and readers for the raw input tables.

Every table is read with an explicit schema, never inferred, so a file that
drifts from the expected layout fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CELL = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("cached", T.StringType()),
    ]
)
CELLS = T.ArrayType(CELL, containsNull=True)

SCHEMAS: dict[str, T.StructType] = {
    "price_files": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("byte_size", T.LongType()),
            T.StructField("sheet_count", T.IntegerType()),
            T.StructField("modified_at", T.TimestampType()),
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("read_error", T.StringType()),
        ]
    ),
    "sheet_rows": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("sheet_index", T.IntegerType()),
            T.StructField("source_sheet", T.StringType()),
            T.StructField("source_row", T.IntegerType()),
            T.StructField("cells", CELLS),
        ]
    ),
    "color_book": T.StructType(
        [
            T.StructField("generation", T.IntegerType()),
            T.StructField("sheet_index", T.IntegerType()),
            T.StructField("source_sheet", T.StringType()),
            T.StructField("source_row", T.IntegerType()),
            T.StructField("cells", CELLS),
        ]
    ),
    "sheet_titles": T.StructType(
        [
            T.StructField("source_sheet", T.StringType()),
            T.StructField("target_file", T.StringType()),
        ]
    ),
    "catalog_sheet": T.StructType(
        [
            T.StructField("export_file", T.StringType()),
            T.StructField("source_row", T.IntegerType()),
            T.StructField("cells", CELLS),
        ]
    ),
}

# Natural keys under which repeated deliveries of a row are identical copies.
ROW_KEYS: dict[str, list[str]] = {
    "sheet_rows": ["file_id", "sheet_index", "source_row"],
    "color_book": ["generation", "sheet_index", "source_row"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Keep one copy of each re-delivered row.

    Copies agree in every column, so deduplicating on the natural key is enough
    and hashes three small columns instead of the whole cell array.
    """
    return df.dropDuplicates(ROW_KEYS[name])


class Tables:
    """Lazy access to the raw tables of one landing folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def price_files(self) -> DataFrame:
        return self.raw("price_files")

    @property
    def sheet_rows(self) -> DataFrame:
        """Decoded sheet rows with re-delivered copies collapsed."""
        return distinct_rows(self.raw("sheet_rows"), "sheet_rows")

    @property
    def color_book(self) -> DataFrame:
        return distinct_rows(self.raw("color_book"), "color_book")

    @property
    def sheet_titles(self) -> DataFrame:
        return self.raw("sheet_titles")

    @property
    def catalog_sheet(self) -> DataFrame:
        """Exported catalogs' rows, which are read back once each."""
        return self.raw("catalog_sheet")
