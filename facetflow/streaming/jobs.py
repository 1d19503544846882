"""Continuous jobs over landing tables with Structured Streaming.

Each job reads a landing table as a stream (files are picked up as they land;
late files are processed whenever they arrive, never dropped), keeps its
progress in a checkpoint folder, and writes results so that a restart after
a stop neither loses nor repeats work:

* alerts go to Spark's file sink, which commits each micro-batch exactly once;
* other tables are partitioned by batch id. A batch adds its own partition and
  rewrites no other; replayed, it replaces only its own.

The run functions drain what has landed (``availableNow``) and return the
result table; calling them again with the same folders resumes from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from facetflow.operators import audit, catalog, inbox
from facetflow.operators.common import written_stage
from facetflow.operators.enrich import ENRICHED_COLUMNS
from facetflow.plans import jobs
from facetflow.plans.pipeline import CatalogRun
from facetflow.plans.workspace import ensure_checkpoint_dir, new_run_dir
from facetflow.sources.tables import SCHEMAS, Tables, table_path
from facetflow.sources.versioned import is_folder

STATUS = "file_id long, source_file string, parser_name string, status string, error string, row_count long"
ISSUES = "file_id long, sheet_index int, source_row int, rule string, severity string, source_file string, source_sheet string, message string"


def read_stream(spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landing table as a stream, with its declared schema.

    The table is a folder to which files are added, or a single file.
    ``files_per_batch`` bounds a micro-batch; by default it takes all new files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(landing_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(landing_dir)


def _drain(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, batch_id: int, root: str) -> None:
    """Add one batch's rows to the table at ``root``; a replayed batch replaces only its own."""
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_id"
    ).parquet(root)


def read_batches(spark: SparkSession, root: str, schema: str | StructType, up_to: int | None = None) -> DataFrame:
    """All rows added so far (or up to a batch), with their batch_id; without any, an empty table."""
    fields = StructType.fromDDL(schema).fields if isinstance(schema, str) else schema.fields
    numbered = StructType([*fields, StructField("batch_id", IntegerType())])
    rows = spark.read.schema(numbered).parquet(root) if is_folder(spark, root) else spark.createDataFrame([], numbered)
    return rows if up_to is None else rows.filter(F.col("batch_id") <= up_to)


# --- file status ----------------------------------------------------------------------


def run_price_file_stream(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Route and count each landed file as it arrives; statuses are appended per file."""
    static_rows = Tables(spark, landing_dir).raw("sheet_rows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = static_rows.join(batch.select("file_id"), "file_id", "left_semi")
        write_batch(inbox.ingest_price_files(batch, rows), batch_id, f"{out_dir}/status")

    _drain(read_stream(spark, landing_dir, "price_files").writeStream.foreachBatch(handle), f"{out_dir}/checkpoint")
    return read_batches(spark, f"{out_dir}/status", STATUS).drop("batch_id")


def stream_price_files(spark, landing_dir):
    return run_price_file_stream(spark, landing_dir, new_run_dir(spark, "stream_price_files"))


# --- late file alerts -------------------------------------------------------------------


def run_late_file_alerts(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """One alert per file landing more than two days after modification, exactly once."""
    alerts = inbox.late_files(read_stream(spark, landing_dir, "price_files"))
    _drain(alerts.writeStream.format("parquet").option("path", f"{out_dir}/alerts"), f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/alerts")


def stream_late_file_alerts(spark, landing_dir):
    return run_late_file_alerts(spark, landing_dir, new_run_dir(spark, "stream_late_file_alerts"))


# --- export audit -----------------------------------------------------------------------


def run_export_audit_stream(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Per-file audit counters kept current as exported rows arrive.

    Each batch adds its own counts to two tables: additive counters per export
    file, and rows per (export file, SKU). Nothing written before is read or
    rewritten, so a batch costs what it brings. Sums over all batches give the
    current counters; duplicate_sku follows from the SKU counts, so a late row
    changes it exactly as if it had been there from the start.
    """
    additive = [c for c in audit.COUNTER_COLUMNS if c != "duplicate_sku"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = audit.audited_rows(batch)
        counts = rows.groupBy("export_file").agg(*audit.audit_counters(rows))
        files = batch.select("export_file").distinct().join(counts, "export_file", "left")
        write_batch(audit.sku_counts(rows), batch_id, f"{out_dir}/sku_counts")
        write_batch(files.select("export_file", *[F.coalesce(c, F.lit(0)).alias(c) for c in additive]), batch_id, f"{out_dir}/counters")

    _drain(read_stream(spark, landing_dir, "catalog_sheet").writeStream.foreachBatch(handle), f"{out_dir}/checkpoint")
    counters = read_batches(spark, f"{out_dir}/counters", "export_file string, " + ", ".join(f"{c} long" for c in additive))
    skus = read_batches(spark, f"{out_dir}/sku_counts", "export_file string, sku string, n long")
    surplus = skus.groupBy("export_file", "sku").agg((F.sum("n") - 1).alias("more")).groupBy("export_file").agg(F.sum("more").alias("duplicate_sku"))
    current = counters.groupBy("export_file").agg(*[F.sum(c).alias(c) for c in additive]).join(surplus, "export_file", "left")
    return current.select("export_file", *[F.coalesce(c, F.lit(0)).alias(c) for c in audit.COUNTER_COLUMNS])


def stream_export_audit(spark, landing_dir):
    return run_export_audit_stream(spark, landing_dir, new_run_dir(spark, "stream_export_audit"))


# --- validation issues and catalog refresh -------------------------------------------------


class LandedRun(CatalogRun):
    """A catalog run over the files of one batch and their rows alone."""

    def __init__(self, spark, landing_dir, batch: DataFrame, **kw):
        super().__init__(spark, landing_dir, **kw)
        # A micro-batch can be read once only, so it is written before several stages use it.
        self.landed = written_stage(batch)

    @property
    def price_files(self) -> DataFrame:
        return self.landed

    @property
    def raw_rows(self) -> DataFrame:
        return super().raw_rows.join(self.landed.select("file_id"), "file_id", "left_semi")


def last_landing(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """The rows that each file brought when it last landed (``landed``: file_id, batch_id)."""
    last = landed.groupBy("file_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["file_id", "batch_id"]).select(rows.columns).drop("batch_id")


def run_validation_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Validation issues per product and rule, upserted as price lists land.

    A batch checks its own files' products and adds their issues; a file that
    lands again replaces its own. Issues of other files stay as they are: no
    rule asks which code a color has, only whether it has one, and a color that
    the dictionary doesn't know gets one in the batch that brings it.
    """
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = LandedRun(spark, landing_dir, batch)
        write_batch(run.validation, batch_id, f"{out_dir}/issues")
        write_batch(run.landed.select("file_id"), batch_id, f"{out_dir}/landed")

    source = read_stream(spark, landing_dir, "price_files", files_per_batch)
    _drain(source.writeStream.foreachBatch(handle), f"{out_dir}/checkpoint")
    issues = read_batches(spark, f"{out_dir}/issues", ISSUES)
    return last_landing(issues, read_batches(spark, f"{out_dir}/landed", "file_id long"))


def stream_validation_issues(spark, landing_dir):
    return run_validation_stream(spark, landing_dir, new_run_dir(spark, "stream_validation_issues"))


def run_catalog_refresh(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Republish the catalog as price lists land, carrying the dictionary across batches.

    A batch extracts and resolves its own files against the newest dictionary
    generation and saves the codes of new colors in the next one. Only then it
    publishes a new catalog version: the products of all batches, as they were
    resolved when they landed, in catalog order. New variants get the code under
    which the dictionary stores them, so later batches give the same one.
    """
    ensure_checkpoint_dir(spark)
    store = f"{out_dir}/dictionary"
    tables = Tables(spark, landing_dir)
    products = f"{out_dir}/products"

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = jobs.read_dictionary(spark, tables, store)
        run = LandedRun(spark, landing_dir, batch, entries=current, quarantine_formula_failures=True, pad_variants=True)
        write_batch(run.enriched.select(ENRICHED_COLUMNS), batch_id, products)
        write_batch(run.landed.select("file_id"), batch_id, f"{out_dir}/landed")
        jobs.save_new_colors(run, current, store)
        landed = read_batches(spark, f"{out_dir}/landed", "file_id long", batch_id)
        everything = last_landing(read_batches(spark, products, run.enriched.select(ENRICHED_COLUMNS).schema, batch_id), landed)
        catalog.write_catalog(catalog.sort_catalog(everything), f"{out_dir}/catalog")

    source = read_stream(spark, landing_dir, "price_files", files_per_batch)
    _drain(source.writeStream.foreachBatch(handle), f"{out_dir}/checkpoint")
    return catalog.read_catalog(spark, f"{out_dir}/catalog")


def stream_catalog_refresh(spark, landing_dir):
    return run_catalog_refresh(spark, landing_dir, new_run_dir(spark, "stream_catalog_refresh"))
