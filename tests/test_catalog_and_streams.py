"""Catalog numbering, late files and streaming restarts on the smallest landing folder."""


from facetflow.operators import catalog, inbox
from facetflow.plans import queries
from facetflow.streaming import jobs as streams
from facetflow.sources.tables import Tables


def test_catalog_rows_are_dense_and_ordered(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    enriched = queries._run(spark, folder).enriched
    numbered = catalog.number_catalog_rows(enriched.repartition(5)).collect()
    rows = sorted(r.catalog_row for r in numbered)
    assert rows == list(range(2, len(numbered) + 2))
    key = lambda r: tuple("" if getattr(r, c) is None else getattr(r, c) for c in catalog.SORT_TEXT) + (
        r.source_file,
        r.file_id,
        r.sheet_index,
        r.source_row,
    )
    by_row = sorted(numbered, key=lambda r: r.catalog_row)
    assert [key(r) for r in by_row] == sorted(key(r) for r in by_row)


def test_overtaken_matches_pairwise_count(spark, data_dir):
    files = Tables(spark, f"{data_dir}/sf0.01").price_files
    got = {r.file_id: r.overtaken for r in inbox.late_arrivals(files).collect()}
    all_files = files.select("file_id", "modified_at", "landed_at").collect()
    for fid, n in got.items():
        me = next(f for f in all_files if f.file_id == fid)
        brute = sum(1 for o in all_files if o.modified_at > me.modified_at and o.landed_at < me.landed_at)
        assert n == brute


def test_price_file_stream_restarts_without_repeats(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    out = str(tmp_path / "stream")
    first = streams.run_price_file_stream(spark, folder, out)
    again = streams.run_price_file_stream(spark, folder, out)
    batch = queries.ingest_price_files(spark, folder)
    as_set = lambda d: {tuple(r) for r in d.select(*batch.columns).collect()}
    assert again.count() == first.count() == batch.count()
    assert as_set(again) == as_set(batch)


def test_export_audit_stream_equals_batch(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    streamed = streams.run_export_audit_stream(spark, folder, str(tmp_path / "audit"))
    batch = queries.audit_catalog(spark, folder)
    as_set = lambda d: {tuple(r) for r in d.select(*batch.columns).collect()}
    assert as_set(streamed) == as_set(batch)


def test_rows_are_numbered_without_copies_of_their_text(spark, monkeypatch):
    products = spark.createDataFrame(
        [("b", None, None, "1", "x", "f", 1, 0, 3), (None, "c", None, "1", "x", "f", 1, 0, 4), ("b", "", "", "1", "x", "f", 1, 0, 2)],
        "category string, color string, shape string, size string, sku string, source_file string, file_id long, sheet_index int, source_row int",
    )
    moved = []
    number = catalog.global_row_number
    monkeypatch.setattr(catalog, "global_row_number", lambda df, *a: moved.append(df.columns) or number(df, *a))
    got = {r.source_row: r.catalog_row for r in catalog.number_catalog_rows(products).collect()}
    assert got == {4: 2, 2: 3, 3: 4}
    assert moved == [products.columns]
