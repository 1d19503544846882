"""End-to-end jobs that write their outputs.

Each job takes its input folder and an output folder, writes what it
publishes, and returns the main result as a DataFrame read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetflow.operators import audit, catalog, codes, dictionary, inbox, price_lists, quality, routing
from facetflow.operators.common import written_stage
from facetflow.plans.pipeline import CatalogRun, PriceListRun
from facetflow.sources.tables import Tables
from facetflow.sources.versioned import VersionTakenError, claim_after, committed_versions, latest_path, next_path, version_path

ISSUE_LOG_PREFIX = "run"


# --- dictionary store ------------------------------------------------------------


def read_dictionary(spark: SparkSession, tables: Tables, store: str) -> DataFrame:
    """Entries of the newest generation: a written one, else the color book's newest."""
    book = tables.color_book
    book_latest = book.agg(F.max("generation")).first()[0]
    written = committed_versions(spark, store, "generation")
    if written and (book_latest is None or written[-1] > book_latest):
        return spark.read.parquet(version_path(store, "generation", written[-1]))
    return dictionary.read_latest_generation(book)


def append_generation(
    spark: SparkSession, current: DataFrame, new_entries: DataFrame, store: str, at_least: int = 1
) -> DataFrame:
    """Write the generation after ``current``: its entries, then new entries whose key is absent.

    Returns the entries added. When nothing is new, nothing is written and the
    result is empty, with the same columns. Raises VersionTakenError if another run
    has written that generation meanwhile (see `with_saved_colors`).
    """
    fresh = written_stage(dictionary.absent_entries(current, new_entries))
    if fresh.isEmpty():
        return current.select("generation", "entry_order", "sheet_index", "source_row", *dictionary.ENTRY_FIELDS).limit(0)
    last = current.agg(F.max("generation")).head()[0] or 0
    gen, path = claim_after(spark, store, "generation", max(last, at_least - 1))
    offset = dictionary.last_entry_order(current)
    snapshot = dictionary.next_snapshot(current, fresh, gen, offset)
    snapshot.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).filter(F.col("entry_order") > offset)


def save_new_colors(run: CatalogRun, current: DataFrame, store: str) -> DataFrame:
    """Write the colors that `run` gave codes to as the next generation; returns the entries added."""
    book_latest = run.tables.color_book.agg(F.max("generation")).first()[0]
    return append_generation(run.spark, current, run.dictionary_entries, store, at_least=(book_latest or 0) + 1)


def with_saved_colors(spark: SparkSession, landing_dir: str, store: str, start: Callable[[DataFrame], CatalogRun]) -> tuple[CatalogRun, DataFrame]:
    """A run (``start`` takes the dictionary) whose new colors are saved, and the entries added.

    If another run saves a generation first, this one starts again from it, so
    no color is lost and no code given twice.
    """
    while True:
        current = written_stage(read_dictionary(spark, Tables(spark, landing_dir), store))
        run = start(current)
        try:
            return run, save_new_colors(run, current, store)
        except VersionTakenError:
            continue


# --- jobs ------------------------------------------------------------------------


def ingest(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Decode-and-route: writes rows with provenance, file statuses and read errors."""
    t = Tables(spark, landing_dir)
    status = inbox.ingest_price_files(t.price_files, t.raw("sheet_rows"))
    status.write.mode("errorifexists").parquet(f"{out_dir}/files")
    # Rows of readable files without a layout are kept too, under a NULL parser_name.
    readable = t.price_files.filter(F.col("read_error").isNull()).select("file_id")
    parsers = inbox.file_status(t.price_files).filter(F.col("status") == "routed").select("file_id", "parser_name")
    rows = t.sheet_rows.join(readable.join(parsers, "file_id", "left"), "file_id")
    rows.write.mode("errorifexists").partitionBy("parser_name").parquet(f"{out_dir}/rows")
    failures = quality.quarantine_files(t.price_files, t.raw("sheet_rows"))
    failures.write.mode("errorifexists").parquet(f"{out_dir}/errors")
    return spark.read.parquet(f"{out_dir}/files")


def split_workbooks(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Writes each mapped sheet's rows under its target name; returns the sheet report.

    The output is partitioned by target name and written with dynamic
    partition overwrite, so only the targets present in this run are replaced.
    """
    t = Tables(spark, landing_dir)
    rows = routing.split_by_sheet(t.price_files, t.raw("sheet_rows"), t.sheet_titles)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(f"{out_dir}/price_lists")
    )
    report = routing.sheet_status(t.price_files, t.raw("sheet_rows"), t.sheet_titles)
    report.write.mode("errorifexists").parquet(f"{out_dir}/sheet_report")
    return spark.read.parquet(f"{out_dir}/sheet_report")


def update_color_dictionary(spark: SparkSession, landing_dir: str, store: str) -> DataFrame:
    """Resolve colors against the newest dictionary and write the next generation.

    Returns the entries added by this run (empty when nothing was new).
    """
    return with_saved_colors(
        spark, landing_dir, store, lambda entries: CatalogRun(spark, landing_dir, entries=entries, quarantine_formula_failures=True)
    )[1]


def rebuild_dictionary(
    spark: SparkSession, landing_dir: str, store: str, above: int = codes.FIRST_FREE_CODE, suffix: str = codes.VARIANT_SUFFIX
) -> DataFrame:
    """The dictionary's generations again, from its base and the archived lists, as if a run had followed each day of landings.

    One allocation over all days gives the codes that daily runs would: a color is new on the first
    day that brings it, and numbers go on from day to day. Each day with new colors makes a
    generation, written to ``store`` as a full snapshot. Returns the colors added.
    """
    tables = Tables(spark, landing_dir)
    base = written_stage(dictionary.load_dictionary(tables.color_book.filter("generation = 0")))
    run = PriceListRun(spark, landing_dir, entries=base)
    day = F.to_date(F.to_utc_timestamp("landed_at", spark.conf.get("spark.sql.session.timeZone"))).alias("run_date")
    dated = run.looked_up.join(run.lists.select(*price_lists.LIST_KEY, day), price_lists.LIST_KEY)
    new_keys = written_stage(codes.find_new_keys(dated, ["run_date"]))
    entries = codes.build_dictionary_entries(new_keys, codes.allocate_codes(new_keys, run.normalized_lookup, above, suffix))
    # One row for each day with new colors.
    days = new_keys.select("run_date").distinct().withColumn("generation", F.row_number().over(Window.orderBy("run_date")))
    added = written_stage(entries.join(new_keys.select("normalized_key", "run_date"), "normalized_key").join(days, "run_date"))
    last = dictionary.last_entry_order(base)
    for generation in range(1, days.count() + 1):
        snapshot = dictionary.next_snapshot(base, added.filter(F.col("generation") <= generation), generation, last)
        snapshot.coalesce(1).write.parquet(version_path(store, "generation", generation))
    return added.select("normalized_key", "generation", "run_date", "article", "color", "color_code")


def build_catalog(spark: SparkSession, landing_dir: str, out_dir: str, store: str | None = None) -> DataFrame:
    """The whole run: dictionary generation, catalog, issue log, summary.

    The new generation is written before the catalog, so a published catalog
    never holds a code that is not saved. Returns the published catalog read
    back.
    """
    store = store or f"{out_dir}/dictionary"
    run, _ = with_saved_colors(
        spark, landing_dir, store, lambda entries: CatalogRun(spark, landing_dir, entries=entries, quarantine_formula_failures=True)
    )
    sorted_catalog = catalog.sort_catalog(run.enriched)
    catalog.write_catalog(sorted_catalog, f"{out_dir}/catalog")
    write_issue_log(run.issues, f"{out_dir}/issues")
    run.summary.write.mode("errorifexists").parquet(f"{out_dir}/summary")
    run.records_per_file.write.mode("errorifexists").parquet(f"{out_dir}/records_per_file")
    return catalog.read_catalog(spark, f"{out_dir}/catalog")


def publish_current_catalog(spark: SparkSession, landing_dir: str, out_dir: str, store: str | None = None) -> DataFrame:
    """Publish what is on sale now: each supplier's newest price list of each kind.

    Writes, each as a new version under ``out_dir``: the dictionary generation
    with this run's new colors (first, so no published code is unsaved), the
    catalog as CSV for import, its rows with their origin, and the log of
    issues and of price lists left out. Returns the rows with their origin.
    """
    store = store or f"{out_dir}/dictionary"
    run, _ = with_saved_colors(spark, landing_dir, store, lambda entries: PriceListRun(spark, landing_dir, entries=entries))
    catalog.write_csv(run.current_catalog, f"{out_dir}/catalog_csv")
    write_issue_log(run.issues, f"{out_dir}/issues")
    _, path = next_path(spark, f"{out_dir}/rows", "version")
    run.current_catalog.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


ISSUE_LOG_SCHEMA = "rule string, file_id long, source_file string, source_sheet string, sheet_index int, source_row int, message string, severity string"


def write_issue_log(issues: DataFrame, root: str) -> str:
    """Write the issue log as a new run version, partitioned by severity."""
    _, path = next_path(issues.sparkSession, root, ISSUE_LOG_PREFIX)
    issues.write.mode("errorifexists").partitionBy("severity").parquet(path)
    return path


def read_issue_log(spark: SparkSession, root: str) -> DataFrame:
    path = latest_path(spark, root, ISSUE_LOG_PREFIX)
    if path is None:
        raise FileNotFoundError(f"no committed issue log under {root}")
    # A run without issues leaves a folder without files, so the schema is declared.
    return spark.read.schema(ISSUE_LOG_SCHEMA).parquet(path).select(*quality.ISSUE_COLUMNS)


def audit_exports(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Audit exported catalogs: writes the detail tables, returns the per-file profile."""
    sheet = Tables(spark, landing_dir).catalog_sheet
    audit.category_counts(sheet).write.mode("errorifexists").parquet(f"{out_dir}/category_counts")
    audit.duplicate_keys(sheet).write.mode("errorifexists").parquet(f"{out_dir}/duplicate_keys")
    audit.problem_rows(sheet).write.mode("errorifexists").parquet(f"{out_dir}/problem_rows")
    audit.audit_catalog(sheet).write.mode("errorifexists").parquet(f"{out_dir}/profile")
    return spark.read.parquet(f"{out_dir}/profile")


def merge_exports(spark: SparkSession, landing_dir: str, master_root: str) -> DataFrame:
    """Upsert all exported catalog rows into the SKU master; writes a new master version."""
    sheet = Tables(spark, landing_dir).catalog_sheet
    previous = latest_path(spark, master_root, "version")
    master = spark.read.parquet(previous) if previous else None
    merged = audit.merge_catalog_exports(sheet, master)
    _, path = next_path(spark, master_root, "version")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
