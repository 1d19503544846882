"""Run quality: validation rules, file quarantine, issue log and run summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetflow.functions.text import has_text
from facetflow.operators.routing import parser_for, unrouted_warnings

ISSUE_COLUMNS = [
    "severity",
    "rule",
    "file_id",
    "source_file",
    "source_sheet",
    "sheet_index",
    "source_row",
    "message",
]

# Product families, in bucket order.
FAMILIES = ["12cut", "16cut", "k9"]


def family(cut: Column, parser_name: Column) -> Column:
    """'12cut', else '16cut' by cut, else 'k9' for sew-on products, else NULL."""
    return (
        F.when(cut == "12cut", F.lit("12cut"))
        .when(cut == "16cut", F.lit("16cut"))
        .when(parser_name == "k9", F.lit("k9"))
    )


def _rules() -> list[tuple[str, str, Column]]:
    """(rule text, severity, condition) for each validation rule."""
    sew = F.col("fixation") == "sew"
    blank = lambda c: ~has_text(F.col(c))
    sku_buildable = F.when(
        sew, has_text(F.col("color")) & has_text(F.col("shape")) & has_text(F.col("size"))
    ).otherwise(
        has_text(F.col("cut"))
        & has_text(F.col("color"))
        & has_text(F.col("size"))
        & has_text(F.col("fixation"))
        & has_text(F.col("color_code"))
    )
    return [
        ("Missing size", "warning", blank("size")),
        ("Missing price", "warning", F.col("price").isNull()),
        ("Negative price", "error", F.coalesce(F.col("price") < 0, F.lit(False))),
        ("Missing quantity", "warning", F.col("quantity").isNull()),
        ("Negative quantity", "error", F.coalesce(F.col("quantity") < 0, F.lit(False))),
        ("Missing color_code", "warning", F.col("cut").isin("12cut", "16cut") & blank("color_code")),
        ("Unable to build SKU", "warning", blank("sku") & F.coalesce(sku_buildable, F.lit(False))),
    ]


def validate_products(enriched: DataFrame) -> DataFrame:
    """One row per (product, broken rule); a row-local projection, no shuffle."""
    broken = F.filter(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(sev).alias("severity")))
                for rule, sev, cond in _rules()
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        enriched.select("file_id", "sheet_index", "source_row", "source_file", "source_sheet", F.inline(broken))
        .select(
            "file_id",
            "sheet_index",
            "source_row",
            "rule",
            "severity",
            "source_file",
            "source_sheet",
            F.concat(
                F.col("rule"),
                F.lit(" for "),
                F.col("source_file"),
                F.lit(":"),
                F.col("source_sheet"),
                F.lit(":"),
                F.col("source_row").cast("string"),
            ).alias("message"),
        )
    )


def positions_per_file(sheet_rows: DataFrame) -> DataFrame:
    """file_id -> number of rows, and of distinct (sheet_index, source_row) positions.

    Each task marks its rows in bitmaps of 32,768 row numbers, so bitmaps are
    shuffled, not rows, and the counts are exact.
    """
    row = F.col("source_row")
    marked = sheet_rows.groupBy("file_id", "sheet_index", F.bitmap_bucket_number(row).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.bitmap_construct_agg(F.bitmap_bit_position(row)).alias("seen")
    )
    return marked.groupBy("file_id").agg(F.sum("rows").alias("rows"), F.sum(F.bitmap_count("seen")).alias("positions"))


def quarantine_files(price_files: DataFrame, sheet_rows: DataFrame, extra_failures: DataFrame | None = None) -> DataFrame:
    """One error per unreadable file, with the number of rows withheld.

    ``extra_failures`` (file_id, reason) adds files that failed later, such as
    a division by zero inside a formula.
    """
    failed = price_files.filter(F.col("read_error").isNotNull()).select(
        "file_id", "source_file", F.col("read_error").alias("reason")
    )
    if extra_failures is not None:
        more = extra_failures.join(price_files.select("file_id", "source_file"), "file_id").join(
            failed.select("file_id"), "file_id", "left_anti"
        )
        failed = failed.unionByName(more.select("file_id", "source_file", "reason"))
    return failed.join(positions_per_file(sheet_rows), "file_id", "left").select(
        "file_id",
        "source_file",
        F.lit("error").alias("severity"),
        F.lit("file_failed").alias("rule"),
        F.concat(F.lit("Failed to process "), F.col("source_file"), F.lit(": "), F.col("reason")).alias("message"),
        F.coalesce(F.col("positions"), F.lit(0)).cast("long").alias("dropped_rows"),
    )


def file_issues(files: DataFrame, severity: str, rule: str, why: Column) -> DataFrame:
    """One issue for each file (file_id, source_file) that was left out, with the reason."""
    return files.select(
        F.lit(severity).alias("severity"),
        F.lit(rule).alias("rule"),
        "file_id",
        "source_file",
        F.lit(None).cast("string").alias("source_sheet"),
        F.lit(None).cast("int").alias("sheet_index"),
        F.lit(None).cast("int").alias("source_row"),
        F.concat(F.lit("Left out "), F.col("source_file"), F.lit(": "), why).alias("message"),
    )


def collect_issues(validation: DataFrame, quarantine: DataFrame, price_files: DataFrame) -> DataFrame:
    """The run's whole issue log: rule breaks, failed files, unrouted files."""
    product_rows = validation.select(*ISSUE_COLUMNS)
    file_rows = quarantine.select(
        "severity",
        "rule",
        "file_id",
        "source_file",
        F.lit(None).cast("string").alias("source_sheet"),
        F.lit(None).cast("int").alias("sheet_index"),
        F.lit(None).cast("int").alias("source_row"),
        "message",
    )
    return product_rows.unionByName(file_rows).unionByName(unrouted_warnings(price_files).select(*ISSUE_COLUMNS))


def family_counts(products: DataFrame) -> DataFrame:
    """Products per family, every family present even when empty."""
    counts = (
        products.select(family(F.col("cut"), F.col("parser_name")).alias("family"))
        .filter(F.col("family").isNotNull())
        .groupBy("family")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    # The three families as a fixed literal list; the counts join to it.
    families = products.sparkSession.createDataFrame([(f,) for f in FAMILIES], "family string")
    return F.broadcast(families).join(counts, "family", "left").select(
        "family", F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products")
    )


def records_per_file(price_files: DataFrame, products: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Product records per routed, non-failed file; zero when it yields none."""
    files = (
        price_files.select("file_id", "source_file", parser_for(F.col("source_file")).alias("parser_name"))
        .filter(F.col("parser_name").isNotNull())
        .join(quarantine.select("file_id"), "file_id", "left_anti")
    )
    counts = products.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    return files.join(counts, "file_id", "left").select(
        "file_id", "source_file", "parser_name", F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records")
    )


SUMMARY_FIELDS = [
    "files_found",
    "files_processed",
    "files_skipped",
    "files_failed",
    "records_created",
    "records_12cut",
    "records_16cut",
    "records_k9",
    "info",
    "warnings",
    "errors",
    "new_colors",
]


def run_summary(
    price_files: DataFrame, products: DataFrame, quarantine: DataFrame, issues: DataFrame, allocations: DataFrame
) -> DataFrame:
    """One summary row of a run, built from (metric, value) rows and pivoted."""
    failed_ids = quarantine.select("file_id", F.lit(True).alias("_failed"))
    files = price_files.select("file_id", parser_for(F.col("source_file")).alias("parser_name")).join(
        failed_ids, "file_id", "left"
    )
    failed = F.coalesce(F.col("_failed"), F.lit(False))
    file_metrics = files.agg(
        F.count(F.lit(1)).alias("files_found"),
        F.count_if(F.col("parser_name").isNotNull() & ~failed).alias("files_processed"),
        F.count_if(F.col("parser_name").isNull() | failed).alias("files_skipped"),
    )
    fam = family(F.col("cut"), F.col("parser_name"))
    product_metrics = products.agg(
        F.count(F.lit(1)).alias("records_created"),
        F.count_if(fam == "12cut").alias("records_12cut"),
        F.count_if(fam == "16cut").alias("records_16cut"),
        F.count_if(fam == "k9").alias("records_k9"),
    )
    issue_metrics = issues.agg(
        F.count_if(F.col("severity") == "warning").alias("warnings"),
        F.count_if(F.col("severity") == "error").alias("errors"),
    )

    def as_rows(df: DataFrame) -> DataFrame:
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("value")) for c in df.columns]))
        ).select("col.*")

    parts = (
        as_rows(file_metrics)
        .unionByName(as_rows(product_metrics))
        .unionByName(as_rows(issue_metrics))
        .unionByName(as_rows(quarantine.agg(F.count(F.lit(1)).alias("files_failed"))))
        .unionByName(as_rows(allocations.agg(F.count(F.lit(1)).alias("new_colors"))))
    )
    wide = parts.groupBy().pivot("metric", [f for f in SUMMARY_FIELDS if f != "info"]).agg(F.first("value"))
    return wide.select(
        *[
            (F.col("files_processed") + 2).cast("long").alias("info") if f == "info" else F.col(f).cast("long").alias(f)
            for f in SUMMARY_FIELDS
        ]
    )
