"""Named queries over a landing folder: each takes (spark, landing_dir).

These are the entry points a scheduler or notebook calls. Each reads the raw
tables of the folder with declared schemas and returns a DataFrame; the ones
that publish something also write it under the session's output folder (see
facetflow.plans.workspace).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetflow.functions.keys import color_keys
from facetflow.functions.text import clean_text, name_style, normalize_size, sku_style
from facetflow.operators import audit, catalog, codes, color_matches, commerceml, dictionary, enrich, inbox, layouts, price_lists, quality
from facetflow.operators import routing
from facetflow.operators.common import written_stage
from facetflow.plans import jobs
from facetflow.plans.pipeline import CatalogRun, PriceListRun
from facetflow.plans.workspace import ensure_checkpoint_dir, new_run_dir
from facetflow.sources.tables import Tables

ROW_KEY = ["file_id", "sheet_index", "source_row"]
DATA_FIRST_ROW = 3


def _run(spark: SparkSession, landing_dir: str) -> CatalogRun:
    ensure_checkpoint_dir(spark)
    return CatalogRun(spark, landing_dir)


def _tables(spark: SparkSession, landing_dir: str) -> Tables:
    ensure_checkpoint_dir(spark)
    return Tables(spark, landing_dir)


# --- inbox and routing ------------------------------------------------------------


def ingest_price_files(spark, landing_dir):
    return jobs.ingest(spark, landing_dir, new_run_dir(spark, "ingest"))


def route_files(spark, landing_dir):
    return routing.route_files(_tables(spark, landing_dir).price_files)


def tag_from_filename(spark, landing_dir):
    return routing.tag_from_filename(_tables(spark, landing_dir).price_files)


def split_consolidated_workbooks(spark, landing_dir):
    return jobs.split_workbooks(spark, landing_dir, new_run_dir(spark, "split"))


def split_by_sheet(spark, landing_dir):
    t = _tables(spark, landing_dir)
    out = new_run_dir(spark, "split_by_sheet")
    rows = routing.split_by_sheet(t.price_files, t.raw("sheet_rows"), t.sheet_titles)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select(
        "file_id", "origin_file", "source_file", "sheet_index", "source_sheet", "source_row", "cells"
    )


def reconcile_sheets(spark, landing_dir):
    t = _tables(spark, landing_dir)
    return routing.reconcile_sheets(t.price_files, t.raw("sheet_rows"), t.sheet_titles)


def drop_blank_rows(spark, landing_dir):
    return inbox.drop_blank_rows(_tables(spark, landing_dir).raw("sheet_rows"))


def profile_cell_kinds(spark, landing_dir):
    return inbox.profile_cell_kinds(_tables(spark, landing_dir).raw("sheet_rows"))


def quarantine_files(spark, landing_dir):
    t = _tables(spark, landing_dir)
    return quality.quarantine_files(t.price_files, t.raw("sheet_rows"))


def latest_price_list_per_supplier(spark, landing_dir):
    return inbox.latest_price_list_per_supplier(_tables(spark, landing_dir).price_files)


def late_arrivals(spark, landing_dir):
    return inbox.late_arrivals(_tables(spark, landing_dir).price_files)


# --- cell functions ------------------------------------------------------------------


def clean_text_cells(spark, landing_dir):
    rows = _tables(spark, landing_dir).raw("sheet_rows")
    return inbox.cleaned_cells(rows).dropDuplicates(ROW_KEY + ["position"])


def to_decimal(spark, landing_dir):
    rows = _tables(spark, landing_dir).raw("sheet_rows")
    return inbox.price_cell_values(rows, 3, DATA_FIRST_ROW).dropDuplicates(ROW_KEY)


def _color_spellings(spark, landing_dir) -> DataFrame:
    rows = _tables(spark, landing_dir).raw("sheet_rows")
    cell = F.get(F.col("cells"), 0)
    return (
        rows.filter((F.col("source_row") >= DATA_FIRST_ROW) & (cell.getField("kind") == "text"))
        .select(cell.getField("text").alias("color_raw"))
        .filter(F.col("color_raw").isNotNull())
        .distinct()
    )


def normalize_keys(spark, landing_dir):
    k = color_keys(F.col("color_raw"))
    return _color_spellings(spark, landing_dir).select(
        "color_raw", k.getField("simple_key").alias("simple_key"), k.getField("normalized_key").alias("normalized_key")
    )


def display_case(spark, landing_dir):
    return _color_spellings(spark, landing_dir).select(
        "color_raw", name_style(F.col("color_raw")).alias("name_style"), sku_style(F.col("color_raw")).alias("sku_style")
    )


def normalize_size_labels(spark, landing_dir):
    cell = F.get(F.col("cells"), layouts.SEWON_COLUMNS.size)
    return (
        _tables(spark, landing_dir)
        .raw("sheet_rows")
        .filter(routing.is_sewon_name(F.col("source_file")) & (cell.getField("kind") == "text"))
        .select(cell.getField("text").alias("size_raw"))
        .filter(F.col("size_raw").isNotNull())
        .distinct()
        .select("size_raw", normalize_size(F.col("size_raw")).alias("size"))
    )


# --- layouts ----------------------------------------------------------------------------


def filter_faceted_rows(spark, landing_dir):
    t = _tables(spark, landing_dir)
    rows = layouts.routed_rows(t.raw("sheet_rows"), [routing.FACETED])
    kept = layouts.filter_faceted_rows(rows).select(*ROW_KEY, "price", "quantity").dropDuplicates(ROW_KEY)
    return layouts.of_readable_files(kept, t.price_files)


def filter_sewon_rows(spark, landing_dir):
    t = _tables(spark, landing_dir)
    rows = layouts.routed_rows(t.raw("sheet_rows"), [routing.SEWON])
    kept = layouts.filter_sewon_rows(rows).select(*ROW_KEY, "size_raw").dropDuplicates(ROW_KEY)
    return layouts.of_readable_files(kept, t.price_files)


def resolve_tail_columns(spark, landing_dir):
    t = _tables(spark, landing_dir)
    rows = layouts.routed_rows(t.raw("sheet_rows"), [routing.FACETED])
    kept = layouts.resolve_tail_columns(layouts.filter_faceted_rows(rows))
    tails = kept.select(*ROW_KEY, F.col("tail_code").alias("color_code"), F.col("tail_sku").alias("sku"))
    return layouts.of_readable_files(tails.dropDuplicates(ROW_KEY), t.price_files)


def fill_down(spark, landing_dir):
    rows = _tables(spark, landing_dir).raw("sheet_rows")
    narrow = rows.select(*ROW_KEY, clean_text(F.get(F.col("cells"), 0).getField("text")).alias("_v"))
    return layouts.carry_down_sheets(narrow, {"color": "_v"}).select(*ROW_KEY, "color")


def extract_faceted(spark, landing_dir):
    t = _tables(spark, landing_dir)
    return layouts.extract_faceted(t.price_files, t.raw("sheet_rows"))


def extract_sewon(spark, landing_dir):
    t = _tables(spark, landing_dir)
    return layouts.extract_sewon(t.price_files, t.raw("sheet_rows"))


def union_products(spark, landing_dir):
    t = _tables(spark, landing_dir)
    return layouts.extract_products(t.price_files, t.raw("sheet_rows"))


def apply_layouts(spark, landing_dir):
    t = _tables(spark, landing_dir)
    return layouts.apply_layouts(t.price_files, t.raw("sheet_rows"), layouts.default_layouts())


def family_counts(spark, landing_dir):
    return quality.family_counts(union_products(spark, landing_dir))


def preview_products(spark, landing_dir, n: int = 20):
    sew = extract_sewon(spark, landing_dir)
    order = [F.col("source_file"), F.col("file_id"), F.col("sheet_index"), F.col("source_row")]
    first = sew.orderBy(*order).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "file_id",
        "source_file",
        "sheet_index",
        "source_row",
        "color",
        "shape",
        "size",
        "quantity",
        "price",
    )


# --- dictionary ---------------------------------------------------------------------------


def load_dictionary(spark, landing_dir):
    return dictionary.load_dictionary(_tables(spark, landing_dir).color_book)


def read_latest_generation(spark, landing_dir):
    return dictionary.read_latest_generation(_tables(spark, landing_dir).color_book)


def latest_per_key(spark, landing_dir):
    return dictionary.latest_per_key(read_latest_generation(spark, landing_dir))


def parse_codes(spark, landing_dir):
    return dictionary.parse_codes(load_dictionary(spark, landing_dir))


def rebuild_color_dictionary(spark, landing_dir):
    """The colors that daily runs over the archived price lists would have added, and when."""
    return jobs.rebuild_dictionary(spark, landing_dir, new_run_dir(spark, "rebuilt"))


def dictionary_generation_diff(spark, landing_dir):
    t = _tables(spark, landing_dir)
    return dictionary.dictionary_generation_diff(dictionary.load_dictionary(t.color_book), t.color_book)


def code_collisions(spark, landing_dir):
    return dictionary.code_collisions(read_latest_generation(spark, landing_dir))


def dictionary_color_history(spark, landing_dir):
    return dictionary.dictionary_color_history(load_dictionary(spark, landing_dir))


def append_generation(spark, landing_dir):
    return update_color_dictionary(spark, landing_dir)


def update_color_dictionary(spark, landing_dir):
    return jobs.update_color_dictionary(spark, landing_dir, new_run_dir(spark, "dictionary"))


# --- code resolution ------------------------------------------------------------------------


def lookup_codes(spark, landing_dir):
    r = _run(spark, landing_dir)
    return r.looked_up.filter(F.col("simple_key").isNotNull()).select(*ROW_KEY, "simple_key", "dict_code")


def lookup_codes_normalized(spark, landing_dir):
    r = _run(spark, landing_dir)
    return r.looked_up.filter(F.col("simple_key").isNotNull()).select(*ROW_KEY, "normalized_key", "norm_code")


def find_new_keys(spark, landing_dir):
    return _run(spark, landing_dir).new_keys


def inherit_variant_codes(spark, landing_dir):
    return codes.inherit_variant_codes(_run(spark, landing_dir).allocations)


def allocate_codes(spark, landing_dir):
    return _run(spark, landing_dir).allocations.select("normalized_key", "first_rank", "color_code", "inherited")


def resolve_codes(spark, landing_dir):
    return _run(spark, landing_dir).resolved.select(*ROW_KEY, "color_code", "code_source")


def build_dictionary_entries(spark, landing_dir):
    return _run(spark, landing_dir).dictionary_entries


# --- enrichment and catalog ------------------------------------------------------------------


def label_fixation(spark, landing_dir):
    products = union_products(spark, landing_dir)
    return enrich.label_fixation(products).select(*ROW_KEY, "fixation", "category", "type")


def build_name(spark, landing_dir):
    return enrich.build_name(union_products(spark, landing_dir)).select(*ROW_KEY, "name")


def build_sku(spark, landing_dir):
    return _run(spark, landing_dir).enriched.select(*ROW_KEY, "sku")


def enrich_products(spark, landing_dir):
    return _run(spark, landing_dir).enriched.select(*enrich.ENRICHED_COLUMNS)


def ceil_price(spark, landing_dir):
    return union_products(spark, landing_dir).select(*ROW_KEY, enrich.ceil_price(F.col("price")).alias("price_rub"))


def project_catalog(spark, landing_dir):
    return enrich.project_catalog(_run(spark, landing_dir).enriched)


def number_catalog_rows(spark, landing_dir):
    ordered = _run(spark, landing_dir).enriched.select(*catalog.SORT_TEXT, *catalog.SOURCE_ORDER)
    return catalog.number_catalog_rows(ordered).select(*ROW_KEY, "catalog_row")


def sort_catalog(spark, landing_dir):
    return catalog.sort_catalog(_run(spark, landing_dir).enriched)


def write_catalog(spark, landing_dir):
    """Publish the catalog, after the dictionary generation that holds its new codes."""
    out, run = new_run_dir(spark, "catalog"), _run(spark, landing_dir)
    jobs.save_new_colors(run, run.entries, f"{out}/dictionary")
    rows = catalog.sort_catalog(run.enriched)
    catalog.write_catalog(rows, f"{out}/catalog")
    catalog.write_csv(rows, f"{out}/catalog_csv")
    return catalog.read_catalog(spark, f"{out}/catalog")


def build_catalog(spark, landing_dir):
    return jobs.build_catalog(spark, landing_dir, new_run_dir(spark, "build"))


# --- price lists over time -----------------------------------------------------------------------


def _lists(spark: SparkSession, landing_dir: str) -> PriceListRun:
    ensure_checkpoint_dir(spark)
    return PriceListRun(spark, landing_dir)


def enrich_price_lists(spark, landing_dir):
    """Enriched products of every price list, consolidated workbooks' mapped sheets included."""
    products = _lists(spark, landing_dir).enriched_lists.withColumnRenamed("source_file", "list_file")
    rest = [c for c in enrich.ENRICHED_COLUMNS if c not in (*ROW_KEY, "source_file", "source_sheet")]
    return products.select(*ROW_KEY, "list_file", "supplier", "kind", *rest)


def publish_current_catalog(spark, landing_dir):
    """Publishes each supplier's newest price list of each kind as one catalog, also as CSV."""
    return jobs.publish_current_catalog(spark, landing_dir, new_run_dir(spark, "current"))


def price_list_history(spark, landing_dir):
    """How each SKU's price moved across a supplier's successive price lists of one kind."""
    run = _lists(spark, landing_dir)
    return price_lists.price_history(run.enriched, run.lists)


def offer_periods(spark, landing_dir):
    """From when to when each supplier offered each SKU at which price."""
    run = _lists(spark, landing_dir)
    return price_lists.offer_periods(price_lists.price_history(run.enriched, run.lists), run.lists)


def reconcile_stock(spark, landing_dir):
    """Products whose stated stock differs from what was received minus what was sold."""
    ensure_checkpoint_dir(spark)
    found = price_lists.stock_differences(PriceListRun(spark, landing_dir, stock=True).enriched)
    return found.select(*ROW_KEY, F.col("source_file").alias("list_file"), "sku", "received", "sold", "quantity", "difference")


def draft_catalog(spark, landing_dir):
    """The current lists priced before new colors are approved: these show by name, and no code is given or saved."""
    products = _lists(spark, landing_dir).drafted
    pending = F.col("simple_key").isNotNull() & F.col("color_code").isNull()
    return catalog.number_catalog_rows(products.withColumn("pending", pending)).select(
        "catalog_row", "file_id", F.col("source_file").alias("list_file"), "sheet_index", "source_row", *enrich.catalog_columns(), "pending"
    )


def stabilize_variant_skus(spark, landing_dir):
    """Products whose new codes are those under which this run saves them, and the SKUs that this renames."""
    run = _lists(spark, landing_dir)
    jobs.save_new_colors(run, run.entries, f"{new_run_dir(spark, 'stable')}/dictionary")
    renamed = F.when(~F.col("plain_sku").eqNullSafe(F.col("sku")), F.col("plain_sku"))
    return run.stabilized.select(*ROW_KEY, F.col("source_file").alias("list_file"), "color", "color_code", "sku", renamed.alias("renamed_from"))


def recover_unrouted_lists(spark, landing_dir, faceted_at=layouts.FACETED_COLUMNS, sewon_at=layouts.SEWON_COLUMNS):
    """Products of files whose name matches no layout, read in the layout that their rows fit.

    Other column positions can be given for each layout.
    """
    found = _lists(spark, landing_dir).recovered(faceted_at, sewon_at)
    return found.select(*[c for c in enrich.ENRICHED_COLUMNS if c != "source_sheet"])


def marketplace_stock_feed(spark, landing_dir):
    """Current price and stock of every article in the color dictionary, for the marketplaces."""
    run = _lists(spark, landing_dir)
    return price_lists.stock_feed(run.entries, run.current_values("sku", "price", "quantity"))


def export_commerceml(spark, landing_dir):
    """Writes the current catalog as CommerceML for the accounting package, one product per SKU, and reads it back."""
    out = f"{new_run_dir(spark, 'commerceml')}/catalog"
    commerceml.write_commerceml(written_stage(commerceml.last_per_sku(_lists(spark, landing_dir).current_catalog)), out)
    return commerceml.read_commerceml(spark, out)


def catalog_import_delta(spark, landing_dir):
    """What the next import must carry: SKUs new, changed or gone since the exports so far."""
    run = _lists(spark, landing_dir)
    return price_lists.import_delta(run.current_values("sku", *price_lists.COMPARED), audit.merge_catalog_exports(run.tables.catalog_sheet))


def review_duplicate_skus(spark, landing_dir):
    """SKUs on several rows of the current catalog, and the columns in which these rows differ."""
    return price_lists.duplicate_skus(_lists(spark, landing_dir).current_catalog)


def diagnose_skipped_files(spark, landing_dir):
    """Why a landed file gave no products, and which layout its rows would fit."""
    run = _lists(spark, landing_dir)
    return price_lists.skipped_files(run.price_files, run.tables.raw("sheet_rows"), run.all_lists, run.failing_lists, run.products)


def unstable_skus(spark, landing_dir):
    """Products whose code or SKU would change on a repeat run, with the new colors in the dictionary."""
    run = _run(spark, landing_dir)
    again = run.repeated().enriched.select(
        *ROW_KEY, F.col("color_code").alias("next_color_code"), F.col("sku").alias("next_sku")
    )
    same = F.col("color_code").eqNullSafe(F.col("next_color_code")) & F.col("sku").eqNullSafe(F.col("next_sku"))
    return run.enriched.join(again, ROW_KEY).filter(~same).select(
        *ROW_KEY, "source_file", "color", "color_code", "next_color_code", "sku", "next_sku"
    )


def suggest_color_matches(spark, landing_dir):
    """Known colors that new ones probably misspell, before they get codes of their own."""
    run = _run(spark, landing_dir)
    return color_matches.suggest_color_matches(run.new_keys, run.normalized_lookup)


# --- quality ------------------------------------------------------------------------------------


def validate_products(spark, landing_dir):
    return _run(spark, landing_dir).validation


def write_issues(spark, landing_dir):
    out = new_run_dir(spark, "issues")
    jobs.write_issue_log(_run(spark, landing_dir).issues, out)
    return jobs.read_issue_log(spark, out)


def run_summary(spark, landing_dir):
    r = _run(spark, landing_dir)
    out = new_run_dir(spark, "summary")
    r.records_per_file.write.mode("errorifexists").parquet(f"{out}/records_per_file")
    return r.summary


def records_per_file(spark, landing_dir):
    return _run(spark, landing_dir).records_per_file


# --- audit of exported catalogs --------------------------------------------------------------------


def audit_catalog(spark, landing_dir):
    return jobs.audit_exports(spark, landing_dir, new_run_dir(spark, "audit"))


def category_counts(spark, landing_dir):
    return audit.category_counts(_tables(spark, landing_dir).catalog_sheet)


def duplicate_keys(spark, landing_dir):
    return audit.duplicate_keys(_tables(spark, landing_dir).catalog_sheet)


def problem_rows(spark, landing_dir):
    return audit.problem_rows(_tables(spark, landing_dir).catalog_sheet)


def check_export_thresholds(spark, landing_dir):
    """Which exported catalogs have too many faulty rows to be imported; also written as a report for each export."""
    findings = written_stage(audit.check_thresholds(_tables(spark, landing_dir).catalog_sheet))
    audit.threshold_report(findings).write.partitionBy("export_file").text(f"{new_run_dir(spark, 'thresholds')}/reports")
    return findings


def sku_price_conflicts(spark, landing_dir):
    return audit.sku_price_conflicts(_tables(spark, landing_dir).catalog_sheet)


def merge_catalog_exports(spark, landing_dir):
    return jobs.merge_exports(spark, landing_dir, new_run_dir(spark, "master"))


def stock_value_by_category(spark, landing_dir):
    return audit.stock_value_by_category(_tables(spark, landing_dir).catalog_sheet)


# --- reports and estimators ---------------------------------------------------------------------------
