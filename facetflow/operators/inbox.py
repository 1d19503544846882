"""The landing inbox: file status, row-level diagnostics and arrival reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.functions.text import DECIMAL, cell_number, clean_text, has_text
from facetflow.operators.common import global_row_number
from facetflow.operators.quality import positions_per_file
from facetflow.operators.routing import parser_for

ROW_KEY = ["file_id", "sheet_index", "source_row"]
# A file is late when it lands more than this many hours after modification.
LATE_AFTER_HOURS = 48


def file_status(price_files: DataFrame) -> DataFrame:
    """parser_name and status ('failed', 'skipped' or 'routed') of every landed file."""
    parser = parser_for(F.col("source_file"))
    return price_files.select(
        "file_id",
        "source_file",
        parser.alias("parser_name"),
        F.when(F.col("read_error").isNotNull(), F.lit("failed"))
        .when(parser.isNull(), F.lit("skipped"))
        .otherwise(F.lit("routed"))
        .alias("status"),
        F.col("read_error").alias("error"),
    )


def ingest_price_files(price_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """File status with the number of distinct decoded row positions per file."""
    counts = positions_per_file(sheet_rows)
    return file_status(price_files).join(counts, "file_id", "left").select(
        "file_id",
        "source_file",
        "parser_name",
        "status",
        "error",
        F.coalesce(F.col("positions"), F.lit(0)).cast("long").alias("row_count"),
    )


def drop_blank_rows(sheet_rows: DataFrame) -> DataFrame:
    """Which rows survive ingestion (any cell) and the audit (any non-blank value).

    Re-delivered copies count once; they are removed after the cells are.
    """
    non_null = F.exists(F.col("cells"), lambda c: c.isNotNull())
    valued = F.exists(
        F.col("cells"),
        lambda c: c.isNotNull() & ((c.getField("kind") != "text") | has_text(c.getField("text"))),
    )
    return sheet_rows.select(
        "file_id",
        "sheet_index",
        "source_row",
        F.coalesce(non_null, F.lit(False)).alias("kept_ingest"),
        F.coalesce(valued, F.lit(False)).alias("kept_audit"),
    ).dropDuplicates(ROW_KEY)


def cleaned_cells(sheet_rows: DataFrame) -> DataFrame:
    """Every non-NULL cell's stripped text, NULL when blank."""
    return (
        sheet_rows.select("file_id", "sheet_index", "source_row", F.posexplode("cells").alias("position", "cell"))
        .filter(F.col("cell").isNotNull())
        .select("file_id", "sheet_index", "source_row", "position", clean_text(F.col("cell.text")).alias("cleaned"))
    )


def price_cell_values(sheet_rows: DataFrame, position: int = 3, first_row: int = 3) -> DataFrame:
    """Exact decimal value of the price cell of each data row; NULL when not numeric."""
    cell = F.get(F.col("cells"), position)
    return sheet_rows.filter((F.col("source_row") >= first_row) & cell.isNotNull()).select(
        "file_id",
        "sheet_index",
        "source_row",
        F.when(cell.getField("kind").isin("number", "text"), cell_number(cell)).cast(DECIMAL).alias("value"),
    )


def profile_cell_kinds(sheet_rows: DataFrame) -> DataFrame:
    """Per file and column position: counts of numbers, formulas, text, empty and other cells.

    Each row becomes a short string with one letter for each cell's kind. Copies of
    re-delivered rows are removed from these strings, and equal ones are counted
    together, before single cells are looked at. Empties past a shorter row's
    end are derived from the file's row count, so short rows are never padded out.
    """

    def letter(cell: F.Column) -> F.Column:
        kind = cell.getField("kind")
        known = F.when(kind.isin("number", "bool"), "n").when(kind == "formula", "f").when(kind == "text", "t")
        return F.when(cell.isNull(), "-").otherwise(F.coalesce(known, F.lit("o")))

    rows = sheet_rows.select(*ROW_KEY, F.array_join(F.transform("cells", letter), "").alias("kinds")).dropDuplicates(ROW_KEY)
    rows = rows.groupBy("file_id", "kinds").agg(F.count(F.lit(1)).alias("n"))
    per_file = rows.groupBy("file_id").agg(F.sum("n").alias("n_rows"), F.max(F.length("kinds")).alias("width"))
    cells = rows.filter("kinds <> ''").select("file_id", "n", F.posexplode(F.split("kinds", "")).alias("position", "kind"))

    def count(kind: str) -> F.Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("n")))

    cells = cells.groupBy("file_id", "position").agg(
        count("n").alias("n_number"), count("f").alias("n_formula"), count("t").alias("n_text"), count("o").alias("n_other")
    )
    positions = per_file.filter(F.col("width") > 0).select(
        "file_id", "n_rows", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("position")
    )
    out = positions.join(cells, ["file_id", "position"], "left")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_number", "n_formula", "n_text", "n_other")]
    out = out.select("file_id", "position", "n_rows", *filled)
    return out.select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        "n_number",
        "n_formula",
        "n_text",
        (F.col("n_rows") - F.col("n_number") - F.col("n_formula") - F.col("n_text") - F.col("n_other"))
        .cast("long")
        .alias("n_empty"),
        "n_other",
    )


def supplier_of(path) -> F.Column:
    """The folder right after '/landing/' in a landing path."""
    return F.regexp_extract(path, r"/landing/([^/]+)", 1)


def price_list_kind(name) -> F.Column:
    """Lower-cased name up to the first '_' followed by a digit, else its stem."""
    lower = F.lower(name)
    head = F.regexp_extract(lower, r"^(.*?)_[0-9]", 1)
    stem = F.regexp_replace(lower, r"\.[^.]*$", "")
    return F.when(lower.rlike(r"_[0-9]"), head).otherwise(stem)


def latest_price_list_per_supplier(price_files: DataFrame) -> DataFrame:
    """Per (supplier, kind): the most recently modified readable file."""
    readable = price_files.filter(F.col("read_error").isNull()).select(
        supplier_of(F.col("path")).alias("supplier"),
        price_list_kind(F.col("source_file")).alias("kind"),
        "file_id",
        "source_file",
        "modified_at",
        "landed_at",
    )
    return readable.groupBy("supplier", "kind").agg(
        F.max_by(
            F.struct("file_id", "source_file", "modified_at"), F.struct("modified_at", "landed_at", "file_id")
        ).alias("w"),
        F.count(F.lit(1)).alias("files"),
    ).select("supplier", "kind", "w.file_id", "w.source_file", "w.modified_at", "files")


def delay_hours():
    return (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("modified_at"))).cast("double") / 3.6e9


def late_files(price_files: DataFrame) -> DataFrame:
    """Files landing more than two days after modification, with the delay."""
    return price_files.filter(
        F.col("landed_at") > F.col("modified_at") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    ).select("file_id", "source_file", "modified_at", "landed_at", delay_hours().alias("delay_hours"))


def _count_before(late: DataFrame, files: DataFrame, column: str, inclusive: bool) -> DataFrame:
    """Per late file: how many files have ``column`` below (or at most) its own value.

    Late files are merged into the sorted list of all files; a late file's
    position in the merged order minus its position among late files is the
    number of files ahead of it. Both positions come from distributed row
    numbers, so no task sees more than its range.
    """
    # Data rows sort before queries on ties for "at most", after them for "below".
    data_kind, query_kind = (0, 1) if inclusive else (1, 0)
    data = files.select(F.col(column).alias("_t"), F.lit(data_kind).alias("_k"), F.lit(None).cast("long").alias("file_id"))
    queries = late.select(F.col(column).alias("_t"), F.lit(query_kind).alias("_k"), "file_id")
    order = [F.col("_t"), F.col("_k"), F.col("file_id")]
    merged = global_row_number(data.unionByName(queries), order, "_pos").filter(F.col("_k") == query_kind)
    among = global_row_number(queries, order, "_qpos")
    return merged.join(among.select("file_id", "_qpos"), "file_id").select(
        "file_id", (F.col("_pos") - F.col("_qpos")).alias(f"_before_{column}")
    )


def _count_containing(late: DataFrame) -> DataFrame:
    """Per late file: how many were modified no later and landed no earlier, itself included.

    Late files are numbered by modification time. Those modified no later than f
    are the first c of them, which fall into at most log2(c) blocks of a power
    of two: one for each bit of c. Every file is listed under its block of each
    size, in order of landing, so that one distributed numbering answers for
    all blocks how many of their files landed no earlier than f.
    """
    numbered = global_row_number(late.select("file_id", "modified_at", "landed_at"), [F.col("modified_at"), F.col("file_id")], "_rank")
    upto = numbered.groupBy("modified_at").agg(F.max("_rank").alias("_upto"))
    total = numbered.count()
    sizes = F.sequence(F.lit(0), F.lit(max(total, 1).bit_length()))
    landed = (-F.unix_micros(F.col("landed_at"))).alias("_landed")
    files = numbered.select(F.explode(sizes).alias("_size"), "_rank", landed).select(
        "_size", F.expr("shiftright(_rank - 1, _size)").alias("_block"), "_landed", F.lit(0).alias("_kind"), F.col("_rank").alias("file_id")
    )
    asked = numbered.join(upto, "modified_at").select(F.explode(sizes).alias("_size"), "_upto", landed, "file_id")
    asked = asked.filter(F.expr("shiftright(_upto, _size) % 2 = 1")).select(
        "_size", F.expr("shiftright(_upto, _size) - 1").alias("_block"), "_landed", F.lit(1).alias("_kind"), "file_id"
    )
    order = [F.col(c) for c in ("_size", "_block", "_landed", "_kind", "file_id")]
    merged = global_row_number(files.unionByName(asked), order, "_pos").filter("_kind = 1")
    among = global_row_number(asked, order, "_asked").select("_size", "file_id", "_asked")
    earlier = F.col("_size") * F.lit(total) + F.expr("shiftleft(_block, _size)")  # files listed under the blocks before
    return (
        merged.join(among, ["_size", "file_id"])
        .groupBy("file_id")
        .agg(F.sum(F.col("_pos") - F.col("_asked") - earlier).alias("_containing"))
    )


def late_arrivals(price_files: DataFrame) -> DataFrame:
    """Late files, each with how many later-modified files landed before it.

    'overtaken' counts files o with o.modified_at > f.modified_at and
    o.landed_at < f.landed_at. Without pairing every file with every other:

        overtaken = #(landed before f) - #(modified at or before f)
                    + #(modified at or before f and landed at or after f)

    The first two are rank counts over all files. In the last term, any such
    file's delay is at least f's delay, so it is itself late: that term counts
    among late files only (see _count_containing).
    """
    late = late_files(price_files)
    landed_before = _count_before(late, price_files, "landed_at", inclusive=False)
    modified_by = _count_before(late, price_files, "modified_at", inclusive=True)
    containing = _count_containing(late)
    return (
        late.join(landed_before, "file_id")
        .join(modified_by, "file_id")
        .join(containing, "file_id", "left")
        .select(
            "file_id",
            "source_file",
            "modified_at",
            "landed_at",
            "delay_hours",
            (
                F.col("_before_landed_at")
                - F.col("_before_modified_at")
                + F.coalesce(F.col("_containing"), F.lit(0))
            )
            .cast("long")
            .alias("overtaken"),
        )
    )
