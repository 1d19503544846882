"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the landing tables registered as views under their own
names and returns the same rows as the named query. They are brute-force
restatements used to check the distributed plans, not execution paths.
"""

ROUTE_FILES = r"""
SELECT file_id, source_file,
       CASE WHEN lower(source_file) LIKE '%12cut%' OR lower(source_file) LIKE '%16cut%' THEN 'cut'
            WHEN starts_with(lower(regexp_replace(source_file, '\.[^.]*$', '')), 'k9') THEN 'k9'
       END AS parser_name
FROM price_files
"""

TAG_FROM_FILENAME = r"""
SELECT file_id, source_file,
       CASE WHEN lower(source_file) LIKE '%12cut%' THEN '12cut' ELSE '16cut' END AS cut,
       CASE WHEN lower(source_file) LIKE '%hot%' THEN 'hot' ELSE 'non' END AS fixation
FROM price_files
WHERE lower(source_file) LIKE '%12cut%' OR lower(source_file) LIKE '%16cut%'
"""

QUARANTINE_FILES = r"""
SELECT f.file_id, f.source_file, 'error' AS severity, 'file_failed' AS rule,
       'Failed to process ' || f.source_file || ': ' || f.read_error AS message,
       (SELECT count(*) FROM (SELECT DISTINCT s.sheet_index, s.source_row
                              FROM sheet_rows s WHERE s.file_id = f.file_id)) AS dropped_rows
FROM price_files f
WHERE f.read_error IS NOT NULL
"""

INGEST_PRICE_FILES = r"""
WITH routed AS (
  SELECT file_id, source_file, read_error,
         CASE WHEN lower(source_file) LIKE '%12cut%' OR lower(source_file) LIKE '%16cut%' THEN 'cut'
              WHEN starts_with(lower(regexp_replace(source_file, '\.[^.]*$', '')), 'k9') THEN 'k9'
         END AS parser_name
  FROM price_files)
SELECT r.file_id, r.source_file, r.parser_name,
       CASE WHEN r.read_error IS NOT NULL THEN 'failed' WHEN r.parser_name IS NULL THEN 'skipped' ELSE 'routed' END
         AS status,
       r.read_error AS error,
       (SELECT count(*) FROM (SELECT DISTINCT s.sheet_index, s.source_row
                              FROM sheet_rows s WHERE s.file_id = r.file_id)) AS row_count
FROM routed r
"""

LATE_ARRIVALS = r"""
SELECT f.file_id, f.source_file, f.modified_at, f.landed_at,
       (epoch_us(f.landed_at) - epoch_us(f.modified_at)) / 3.6e9 AS delay_hours,
       (SELECT count(*) FROM price_files o
        WHERE o.modified_at > f.modified_at AND o.landed_at < f.landed_at) AS overtaken
FROM price_files f
WHERE f.landed_at > f.modified_at + INTERVAL 48 HOUR
"""

LATEST_PRICE_LIST_PER_SUPPLIER = r"""
WITH r AS (
  SELECT regexp_extract(path, '/landing/([^/]+)', 1) AS supplier,
         CASE WHEN regexp_matches(lower(source_file), '_[0-9]')
              THEN regexp_extract(lower(source_file), '^(.*?)_[0-9]', 1)
              ELSE regexp_replace(lower(source_file), '\.[^.]*$', '') END AS kind,
         file_id, source_file, modified_at, landed_at
  FROM price_files
  WHERE file_id NOT IN (SELECT file_id FROM price_files WHERE read_error IS NOT NULL)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY supplier, kind
                               ORDER BY modified_at DESC, landed_at DESC, file_id DESC) AS rn,
            count(*) OVER (PARTITION BY supplier, kind) AS files
  FROM r)
SELECT supplier, kind, file_id, source_file, modified_at, files FROM ranked WHERE rn = 1
"""

DUPLICATE_ROWS_PER_FILE = r"""
SELECT file_id, count(*) AS rows,
       count(*) - count(DISTINCT (sheet_index, source_row)) AS duplicates
FROM sheet_rows
GROUP BY file_id
"""

ALL: dict[str, str] = {
    "route_files": ROUTE_FILES,
    "tag_from_filename": TAG_FROM_FILENAME,
    "quarantine_files": QUARANTINE_FILES,
    "ingest_price_files": INGEST_PRICE_FILES,
    "late_arrivals": LATE_ARRIVALS,
    "latest_price_list_per_supplier": LATEST_PRICE_LIST_PER_SUPPLIER,
    "approx_duplicate_rows": DUPLICATE_ROWS_PER_FILE,
}
