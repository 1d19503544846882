"""Small in-memory landing tables for tests, built with the declared schemas."""

from datetime import datetime

from facetflow.sources.tables import SCHEMAS

T0 = datetime(2026, 1, 1)


def cell(value):
    """A cell from a Python value: str -> text (or formula with '='), numbers, bools, None."""
    if value is None:
        return None
    if isinstance(value, bool):
        return ("bool", "true" if value else "false", None)
    if isinstance(value, (int, float)):
        return ("number", repr(value) if isinstance(value, float) else str(value), None)
    if value.startswith("="):
        return ("formula", value, None)
    return ("text", value, None)


def price_files(spark, files):
    """files: list of (file_id, source_file[, read_error])."""
    rows = []
    for f in files:
        file_id, name = f[0], f[1]
        err = f[2] if len(f) > 2 else None
        rows.append((file_id, f"/landing/supplier_01/2026-01-01/{name}", name, 100, 1, T0, T0, err))
    return spark.createDataFrame(rows, SCHEMAS["price_files"])


def sheet_rows(spark, file_id, name, sheets):
    """sheets: list of (sheet_title, {row_number: [values...]}); widths are padded per sheet."""
    rows = []
    for index, (title, body) in enumerate(sheets):
        width = max((len(v) for v in body.values()), default=0)
        for r, values in body.items():
            cells = [cell(v) for v in values] + [None] * (width - len(values))
            rows.append((file_id, name, index, title, r, cells))
    return spark.createDataFrame(rows, SCHEMAS["sheet_rows"])


def color_book(spark, generation, sheets):
    rows = []
    for index, (title, body) in enumerate(sheets):
        for r, values in body.items():
            rows.append((generation, index, title, r, [cell(v) for v in values]))
    return spark.createDataFrame(rows, SCHEMAS["color_book"])
