"""Routing landed workbooks to layouts, and splitting consolidated workbooks.

Routing is decided from the file name alone, before any row is decoded, so a
file that no layout accepts costs nothing downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FACETED = "cut"
SEWON = "k9"

# Markers in a lower-cased file name that select the faceted layout.
FACETED_MARKERS = ("12cut", "16cut")
# Prefix of a lower-cased file stem that selects the sew-on layout.
SEWON_PREFIX = "k9"
# Prefix of consolidated stock workbooks (case-sensitive).
CONSOLIDATED_PREFIX = "svodka_"


def file_stem(name: Column) -> Column:
    """The name without its last extension ('K9.v2.xlsx' -> 'K9.v2')."""
    return F.regexp_replace(name, r"\.[^.]*$", "")


def is_faceted_name(name: Column) -> Column:
    lower = F.lower(name)
    out = lower.contains(FACETED_MARKERS[0])
    for marker in FACETED_MARKERS[1:]:
        out = out | lower.contains(marker)
    return out


def is_sewon_name(name: Column) -> Column:
    return ~is_faceted_name(name) & F.lower(file_stem(name)).startswith(SEWON_PREFIX)


def lowered_parser(lower: Column) -> Column:
    """parser_for of a name that is in lower case already."""
    faceted = lower.contains(FACETED_MARKERS[0])
    for marker in FACETED_MARKERS[1:]:
        faceted = faceted | lower.contains(marker)
    # A name starts like its stem, as the prefix has no dot.
    return F.when(faceted, F.lit(FACETED)).when(lower.startswith(SEWON_PREFIX), F.lit(SEWON))


def parser_for(name: Column) -> Column:
    """'cut' for faceted names, else 'k9' for sew-on names, else NULL."""
    return F.when(is_faceted_name(name), F.lit(FACETED)).when(
        F.lower(file_stem(name)).startswith(SEWON_PREFIX), F.lit(SEWON)
    )


def route_files(price_files: DataFrame) -> DataFrame:
    """file_id, source_file, parser_name: the layout each landed file goes to."""
    return price_files.select("file_id", "source_file", parser_for(F.col("source_file")).alias("parser_name"))


def unrouted_warnings(price_files: DataFrame) -> DataFrame:
    """One warning per file that no layout accepts."""
    routed = route_files(price_files)
    return routed.filter(F.col("parser_name").isNull()).select(
        F.lit("warning").alias("severity"),
        F.lit("no_parser").alias("rule"),
        "file_id",
        "source_file",
        F.lit(None).cast("string").alias("source_sheet"),
        F.lit(None).cast("int").alias("sheet_index"),
        F.lit(None).cast("int").alias("source_row"),
        F.concat(F.lit("No parser found for "), F.col("source_file"), F.lit(".")).alias("message"),
    )


def tag_from_filename(price_files: DataFrame) -> DataFrame:
    """Cut and fixation of faceted price lists, read from the file name."""
    lower = F.lower(F.col("source_file"))
    return price_files.filter(is_faceted_name(F.col("source_file"))).select(
        "file_id",
        "source_file",
        F.when(lower.contains("12cut"), F.lit("12cut")).otherwise(F.lit("16cut")).alias("cut"),
        F.when(lower.contains("hot"), F.lit("hot")).otherwise(F.lit("non")).alias("fixation"),
    )


def consolidated_files(price_files: DataFrame) -> DataFrame:
    """Readable consolidated workbooks (name starts with 'svodka_')."""
    return price_files.filter(
        F.col("read_error").isNull() & F.col("source_file").startswith(CONSOLIDATED_PREFIX)
    ).select("file_id", "source_file")


def split_by_sheet(price_files: DataFrame, sheet_rows: DataFrame, sheet_titles: DataFrame) -> DataFrame:
    """Rows of consolidated workbooks' mapped sheets, relabelled with the target name.

    Copies of re-delivered rows are removed from these rows alone. Titles and file list
    are joined as the planner sees fit (it broadcasts a side only when it is small).
    """
    files = consolidated_files(price_files).withColumnRenamed("source_file", "origin_file")
    rows = sheet_rows.filter(F.col("source_file").startswith(CONSOLIDATED_PREFIX)).drop("source_file").join(files, "file_id", "inner")
    rows = rows.join(sheet_titles.withColumnRenamed("target_file", "source_file"), "source_sheet", "inner")
    rows = rows.dropDuplicates(["file_id", "sheet_index", "source_row"])
    return rows.select(
        "file_id", "origin_file", "source_file", "sheet_index", "source_sheet", "source_row", "cells"
    )


def with_split_sheets(sheet_rows: DataFrame, sheet_titles: DataFrame, only_mapped: bool = False) -> DataFrame:
    """``sheet_rows`` with mapped sheets of consolidated workbooks under their target names.

    Such rows then count as price lists. If a file with a target's name has
    landed too, the products of both are kept. ``only_mapped`` drops the other
    sheets of these workbooks.
    """
    # A short list kept by hand: looked up as a map, so no join has to move the cells.
    targets = sheet_titles.agg(F.map_from_entries(F.collect_list(F.struct("source_sheet", "target_file")))).scalar()
    consolidated = F.col("source_file").startswith(CONSOLIDATED_PREFIX)
    target = F.when(consolidated, F.try_element_at(targets, F.col("source_sheet")))
    if only_mapped:
        sheet_rows = sheet_rows.filter(~consolidated | target.isNotNull())
    return sheet_rows.withColumn("source_file", F.coalesce(target, "source_file"))


def sheet_status(price_files: DataFrame, sheet_rows: DataFrame, sheet_titles: DataFrame) -> DataFrame:
    """What the split makes of every sheet of every consolidated workbook.

    One row per distinct (sheet_index, source_sheet) of each file, labelled
    'unknown' (unmapped title), 'overwritten' (its target already exists as a
    landed file) or 'created'; plus one 'skipped' row per expected title the
    file lacks.
    """
    files = consolidated_files(price_files)
    sheets = sheet_rows.select("file_id", "sheet_index", "source_sheet").distinct().join(files, "file_id", "inner")
    existing = price_files.select(F.col("source_file").alias("target_file")).distinct().withColumn(
        "exists", F.lit(True)
    )
    titles = sheet_titles.join(existing, "target_file", "left")
    labelled = sheets.join(titles, "source_sheet", "left").select(
        "file_id",
        "source_file",
        "sheet_index",
        "source_sheet",
        "target_file",
        F.when(F.col("target_file").isNull(), F.lit("unknown"))
        .when(F.col("exists"), F.lit("overwritten"))
        .otherwise(F.lit("created"))
        .alias("status"),
    )
    # Every file expects every title of the list, which people keep by hand.
    every = sheet_titles.agg(F.collect_list(F.struct("source_sheet", "target_file"))).scalar()
    expected = files.select("file_id", "source_file", F.inline(every))
    present = sheets.select("file_id", "source_sheet")
    skipped = expected.join(present, ["file_id", "source_sheet"], "left_anti").select(
        "file_id",
        "source_file",
        F.lit(None).cast("int").alias("sheet_index"),
        "source_sheet",
        "target_file",
        F.lit("skipped").alias("status"),
    )
    return labelled.unionByName(skipped)


def reconcile_sheets(price_files: DataFrame, sheet_rows: DataFrame, sheet_titles: DataFrame) -> DataFrame:
    """Per consolidated file, how many sheets the split created, overwrote, skipped or found unknown."""
    return (
        sheet_status(price_files, sheet_rows, sheet_titles)
        .groupBy("file_id", "source_file", "status")
        .agg(F.count(F.lit(1)).alias("sheets"))
    )
