"""The catalog build as one lazily assembled plan.

Each stage is a DataFrame built from the previous ones. Products, which feed
several outputs (catalog, issues, summary, dictionary entries), are written
once to the shared output folder, so each output reuses the same decoded rows
and a lost executor never forces a re-read of the raw sheets.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.functions.text import code_display
from facetflow.operators import catalog, codes, dictionary, enrich, layouts, price_lists, quality, routing
from facetflow.operators.common import written_stage
from facetflow.sources.tables import Tables


class CatalogRun:
    """All stages of one catalog build over a landing folder.

    ``entries`` overrides the dictionary (typed entries of one generation);
    by default the newest generation of the landing folder's color book is used.
    ``quarantine_formula_failures`` also withholds price lists in which a formula
    divides by zero, as a full build must. ``pad_variants`` gives new variants
    the code under which the dictionary will store them. ``stock`` adds to the
    products the numbers received and sold.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        entries: DataFrame | None = None,
        quarantine_formula_failures: bool = False,
        materialize: bool = True,
        pad_variants: bool = False,
        stock: bool = False,
    ):
        self.spark = spark
        self.tables = Tables(spark, landing_dir)
        self._entries = entries
        self.quarantine_formula_failures = quarantine_formula_failures
        self.materialize = materialize
        self.pad_variants = pad_variants
        self.stock = stock

    # --- inputs -------------------------------------------------------------

    @property
    def price_files(self) -> DataFrame:
        return self.tables.price_files

    @property
    def raw_rows(self) -> DataFrame:
        """Sheet rows, copies included (layouts collapse them late).

        A full build also reads the price lists inside consolidated workbooks.
        """
        rows = self.tables.raw("sheet_rows")
        return routing.with_split_sheets(rows, self.tables.sheet_titles) if self.quarantine_formula_failures else rows

    @cached_property
    def entries(self) -> DataFrame:
        entries = self._entries
        if entries is None:
            entries = dictionary.read_latest_generation(self.tables.color_book)
        return written_stage(entries) if self.materialize else entries

    @cached_property
    def lookups(self) -> DataFrame:
        # Dictionary-sized (it does not grow with the price lists) and used by
        # several joins: computed once.
        df = dictionary.latest_per_key(self.entries)
        return written_stage(df) if self.materialize else df

    @property
    def simple_lookup(self) -> DataFrame:
        return self.lookups.filter(F.col("level") == "simple").select("key", "color_code")

    @property
    def normalized_lookup(self) -> DataFrame:
        return self.lookups.filter(F.col("level") == "normalized").select("key", "color_code")

    # --- stages -------------------------------------------------------------

    @cached_property
    def all_products(self) -> DataFrame:
        """Products of every readable routed file, with the formula failure flag."""
        return layouts.extract_products(self.price_files, self.raw_rows, keep_fails=True, stock=self.stock)

    @cached_property
    def failing_lists(self) -> DataFrame:
        """Price lists with a formula that divides by zero; a consolidated workbook can hold others."""
        # Taken from the same extracted rows, so formulas are evaluated once.
        return written_stage(self.all_products.filter("formula_fails").select(*price_lists.LIST_KEY).distinct())

    @cached_property
    def formula_failures(self) -> DataFrame:
        """The failing lists that are whole files."""
        files = self.failing_lists.join(self.price_files.select(*price_lists.LIST_KEY), price_lists.LIST_KEY)
        return files.select("file_id", F.lit("division by zero in a formula").alias("reason"))

    @cached_property
    def quarantine(self) -> DataFrame:
        extra = self.formula_failures if self.quarantine_formula_failures else None
        return quality.quarantine_files(self.price_files, self.raw_rows, extra)

    @cached_property
    def products(self) -> DataFrame:
        df = self.all_products
        if self.quarantine_formula_failures:
            df = df.join(self.failing_lists, price_lists.LIST_KEY, "left_anti")
        return df.select(*layouts.PRODUCT_COLUMNS)

    @cached_property
    def looked_up(self) -> DataFrame:
        df = codes.with_lookups(self.products, self.simple_lookup, self.normalized_lookup)
        return written_stage(df) if self.materialize else df  # the key functions run in Python: once is enough

    @cached_property
    def new_keys(self) -> DataFrame:
        return codes.find_new_keys(self.looked_up)

    @cached_property
    def allocations(self) -> DataFrame:
        df = codes.allocate_codes(self.new_keys, self.normalized_lookup)
        return written_stage(df) if self.materialize else df

    @cached_property
    def resolved(self) -> DataFrame:
        return codes.resolve_codes(self.looked_up, self.allocations, self.pad_variants)

    @cached_property
    def enriched(self) -> DataFrame:
        df = enrich.enrich(self.resolved)
        return written_stage(df) if self.materialize else df

    @cached_property
    def dictionary_entries(self) -> DataFrame:
        return codes.build_dictionary_entries(self.new_keys, self.allocations)

    @cached_property
    def validation(self) -> DataFrame:
        return quality.validate_products(self.enriched)

    @cached_property
    def issues(self) -> DataFrame:
        issues = quality.collect_issues(self.validation, self.quarantine, self.price_files)
        if self.quarantine_formula_failures:
            parts = self.failing_lists.join(self.formula_failures, "file_id", "left_anti")
            issues = issues.unionByName(quality.file_issues(parts, "error", "file_failed", F.lit("division by zero in a formula")))
        return issues

    @cached_property
    def summary(self) -> DataFrame:
        return quality.run_summary(self.price_files, self.products, self.quarantine, self.issues, self.allocations)

    @cached_property
    def records_per_file(self) -> DataFrame:
        return quality.records_per_file(self.price_files, self.products, self.quarantine)

    def repeated(self) -> CatalogRun:
        """The same products resolved once more, with this run's new colors in the dictionary."""
        added = written_stage(dictionary.absent_entries(self.entries, self.dictionary_entries))
        entries = dictionary.next_snapshot(self.entries, added, 0, dictionary.last_entry_order(self.entries))
        again = CatalogRun(self.spark, self.tables.base_dir, entries)
        keyed = self.looked_up.drop("dict_code", "norm_code")
        again.looked_up = written_stage(
            codes.lookup_codes_normalized(codes.lookup_codes(keyed, again.simple_lookup), again.normalized_lookup)
        )
        return again


# Product columns that only a run with ``stock`` has.
STOCK_COLUMNS = ["received", "sold"]


class PriceListRun(CatalogRun):
    """A build over price lists: landed ones, and mapped sheets of consolidated workbooks.

    Products carry their list's own name in ``source_file``. A list in which a
    formula divides by zero is left out, other lists of its workbook stay.
    """

    @property
    def raw_rows(self) -> DataFrame:
        return routing.with_split_sheets(self.tables.raw("sheet_rows"), self.tables.sheet_titles, only_mapped=True)

    @cached_property
    def all_lists(self) -> DataFrame:
        return price_lists.price_lists(self.price_files, self.tables.raw("sheet_rows"), self.tables.sheet_titles)

    @cached_property
    def lists(self) -> DataFrame:
        return written_stage(self.all_lists.join(self.failing_lists, price_lists.LIST_KEY, "left_anti"))

    @cached_property
    def products(self) -> DataFrame:
        kept = self.all_products.join(self.failing_lists, price_lists.LIST_KEY, "left_anti")
        return kept.select(*layouts.PRODUCT_COLUMNS, *(STOCK_COLUMNS if self.stock else []))

    @cached_property
    def looked_up(self) -> DataFrame:
        # Products and spellings are written already; joining them again takes less than a third copy.
        return codes.with_lookups(self.products, self.simple_lookup, self.normalized_lookup)

    @cached_property
    def enriched(self) -> DataFrame:
        """Not written: each query reads these products once, and Spark works out only what it takes from them."""
        return enrich.enrich(self.resolved)

    @cached_property
    def enriched_lists(self) -> DataFrame:
        """Enriched products with the supplier and kind of their list."""
        return self.enriched.join(self.lists.select(*price_lists.LIST_KEY, "supplier", "kind"), price_lists.LIST_KEY)

    @cached_property
    def newest(self) -> DataFrame:
        return written_stage(price_lists.newest_lists(self.lists))

    @cached_property
    def drafted(self) -> DataFrame:
        """The newest lists' products before new colors are approved: these have no code."""
        current = self.looked_up.join(self.newest.select(*price_lists.LIST_KEY), price_lists.LIST_KEY)
        return enrich.enrich(codes.drafted_codes(current))

    @cached_property
    def stabilized(self) -> DataFrame:
        """Enriched products whose new codes have the form in which the dictionary stores them; ``plain_sku`` is the SKU without."""
        new = F.col("code_source") == "allocated"
        stored = self.resolved.withColumn("plain_sku", enrich.sku_column())
        return enrich.enrich(stored.withColumn("color_code", F.when(new, code_display(F.col("color_code"))).otherwise(F.col("color_code"))))

    def recovered(self, faceted_at: layouts.FacetedColumns, sewon_at: layouts.SewonColumns) -> DataFrame:
        """Enriched products of files whose name leads to no layout, read in the one that their rows fit.

        Colors keep the codes that the dictionary or the list itself has for them.
        """
        rows = self.tables.raw("sheet_rows")
        skipped = price_lists.skipped_files(self.price_files, rows, self.all_lists, self.failing_lists, self.products)
        unrouted = written_stage(skipped.filter("reason = 'unrouted' and fits is not null").select("file_id", "fits"))
        found = None
        for layout in (routing.FACETED, routing.SEWON):
            files = unrouted.filter(F.col("fits") == layout).select("file_id")
            products = layouts.extract_as(rows.join(files, "file_id", "left_semi"), layout, faceted_at, sewon_at)
            found = products if found is None else found.unionByName(products)
        found = written_stage(found)
        found = found.join(found.filter("formula_fails").select("file_id").distinct(), "file_id", "left_anti").drop("formula_fails")
        return enrich.enrich(codes.resolve_codes(codes.with_lookups(found, self.simple_lookup, self.normalized_lookup), None))

    @cached_property
    def current_products(self) -> DataFrame:
        """The newest lists' products, enriched once these are picked out of all lists, with their supplier."""
        current = self.looked_up.join(self.newest.select(*price_lists.LIST_KEY, "supplier"), price_lists.LIST_KEY)
        return enrich.enrich(codes.resolve_codes(current, self.allocations, self.pad_variants))

    def numbered(self, *columns: str) -> DataFrame:
        """Current products with their catalog_row, and of their columns only these and what the order needs.

        Sorting reads the products twice, so they are written before, without what nobody asked for.
        """
        needed = dict.fromkeys([*catalog.SORT_TEXT, *catalog.SOURCE_ORDER, *columns])
        return catalog.number_catalog_rows(written_stage(self.current_products.select(*needed)))

    def current_values(self, *names: str) -> DataFrame:
        """catalog_row and some of the current catalog's columns (not color, which needs its code)."""
        shown = dict(zip(enrich.CATALOG_COLUMNS, enrich.catalog_columns()))
        return self.numbered(*names).select("catalog_row", *[shown[name] for name in names])

    @cached_property
    def current_catalog(self) -> DataFrame:
        """The newest lists' products in catalog order, with their origin."""
        return self.numbered("supplier", "color_code", *enrich.CATALOG_COLUMNS).select(
            "catalog_row",
            "supplier",
            "file_id",
            F.col("source_file").alias("list_file"),
            "sheet_index",
            "source_row",
            *enrich.catalog_columns(),
        )

    @cached_property
    def issues(self) -> DataFrame:
        """Broken rules of current products, and every file or list that the catalog leaves out."""
        unreadable = self.price_files.filter(F.col("read_error").isNotNull())
        readable = self.price_files.filter(F.col("read_error").isNull())
        left_out = [
            (unreadable, "error", "file_failed", F.col("read_error")),
            (self.failing_lists, "error", "file_failed", F.lit("division by zero in a formula")),
            (readable.join(self.all_lists, "file_id", "left_anti"), "warning", "no_parser", F.lit("no layout for this name")),
            (
                self.lists.join(self.newest, price_lists.LIST_KEY, "left_anti"),
                "info",
                "superseded",
                F.lit("a newer price list replaces it"),
            ),
        ]
        out = quality.validate_products(self.current_products).select(*quality.ISSUE_COLUMNS)
        for files, severity, rule, why in left_out:
            out = out.unionByName(quality.file_issues(files, severity, rule, why))
        return out
