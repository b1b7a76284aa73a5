"""What the profiling, line-item, checkpoint and configuration jobs compute,
stated as DuckDB SQL over the input tables registered as views under their
table names.  Tests run these."""

from tidyload.plans.orders_sql import CHECKED_ORDERS

NULL_RATE_PROFILE = """
WITH long AS (
  SELECT source_name, 'order_id' AS field, order_id AS v FROM order_records
  UNION ALL SELECT source_name, 'customer_id', customer_id FROM order_records
  UNION ALL SELECT source_name, 'status', status FROM order_records
  UNION ALL SELECT source_name, 'total', total FROM order_records
  UNION ALL SELECT source_name, 'currency', currency FROM order_records
  UNION ALL SELECT source_name, 'order_date', order_date FROM order_records
)
SELECT source_name, field, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
  count(*) FILTER (WHERE v IS NOT NULL AND trim(v) = '') AS blanks,
  count(*) FILTER (WHERE v IS NOT NULL AND trim(v) <> '' AND v <> trim(v)) AS padded,
  count(DISTINCT v) AS distinct_values
FROM long GROUP BY ALL
"""

SCHEMA_DRIFT_REPORT = """
WITH e AS (SELECT source_name, extracted_at, unnest(map_entries(attrs)) AS kv FROM order_records)
SELECT source_name, kv.key AS attr_key, count(*) AS rows, count(kv.value) AS non_null,
  min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
  CAST(max(length(kv.value)) AS INTEGER) AS max_length
FROM e GROUP BY ALL
"""

EXACT_DUPLICATE_RECORDS = """
SELECT any_value(source_name) AS source_name, file_path, line_no, count(*) AS rows,
  count(DISTINCT extracted_at) AS pulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_records o2
                                    WHERE o2.file_path = o.file_path AND o2.line_no = o.line_no)) AS identical
FROM order_records o GROUP BY file_path, line_no HAVING count(*) > 1
"""

DAILY_INGEST_SUMMARY = CHECKED_ORDERS + """
, d AS (SELECT source_name, CAST(extracted_at AS DATE) AS day, count(*) AS n
        FROM (SELECT DISTINCT * FROM order_records) GROUP BY ALL)
SELECT c.source_name, CAST(c.extracted_at AS DATE) AS day, count(*) AS rows,
  count(DISTINCT CASE WHEN regexp_full_match(t_oid, '[0-9]+') THEN TRY_CAST(t_oid AS BIGINT) END) AS orders,
  count(outcome_error) AS rejected,
  count(*) - any_value(d.n) AS duplicates,
  count(*) FILTER (WHERE c.extracted_at > c.updated_at + INTERVAL 24 HOUR) AS late
FROM checked c JOIN d ON d.source_name = c.source_name AND d.day = CAST(c.extracted_at AS DATE)
GROUP BY c.source_name, CAST(c.extracted_at AS DATE)
"""

TOP_REPEATED_ORDERS = """
WITH c AS (
  SELECT source_name, TRY_CAST(trim(order_id) AS BIGINT) AS oid, updated_at FROM order_records
  WHERE regexp_full_match(trim(order_id), '[0-9]+') AND TRY_CAST(trim(order_id) AS BIGINT) IS NOT NULL
), p AS (
  SELECT source_name, oid, count(*) AS rows, count(DISTINCT updated_at) AS versions FROM c GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY rows DESC, oid ASC) AS rk,
         sum(rows) OVER (PARTITION BY source_name) AS total FROM p
)
SELECT source_name, CAST(rk AS INTEGER) AS rank, oid AS order_id, rows, versions, rows / total AS share
FROM r WHERE rk <= 10
"""

INGEST_VOLUME_BY_HOUR = CHECKED_ORDERS + """
SELECT source_name, date_trunc('hour', extracted_at) AS window_start, count(*) AS rows,
  count(outcome_error) AS rejected, count(*) FILTER (WHERE extracted_at > updated_at + INTERVAL 24 HOUR) AS late
FROM checked GROUP BY ALL
"""

# Line records with each field checked and typed.
_CHECKED_LINES = r"""
WITH r AS (
  SELECT *, trim(order_id) AS t_oid, trim(item_no) AS t_item, trim(quantity) AS t_qty,
         trim(unit_price) AS t_price, trim(amount) AS t_amount
  FROM order_line_records
), v AS (
  SELECT *,
    CASE WHEN t_oid IS NULL OR t_oid = '' THEN 'required field is null'
         WHEN NOT regexp_full_match(t_oid, '[0-9]+') OR TRY_CAST(t_oid AS BIGINT) IS NULL THEN 'not a bigint' END AS r_oid,
    CASE WHEN t_item IS NULL OR t_item = '' THEN 'required field is null'
         WHEN NOT regexp_full_match(t_item, '[0-9]+') OR TRY_CAST(t_item AS INTEGER) IS NULL THEN 'not an int' END AS r_item,
    CASE WHEN t_qty IS NULL OR t_qty = '' THEN 'required field is null'
         WHEN NOT regexp_full_match(t_qty, '[0-9]+(\.0+)?') OR coalesce(TRY_CAST(split_part(t_qty, '.', 1) AS BIGINT), 0) <= 0
         THEN 'not a positive whole number' END AS r_qty,
    CASE WHEN t_price IS NULL OR t_price = '' THEN 'required field is null'
         WHEN NOT regexp_full_match(t_price, '-?[0-9]+(\.[0-9]{1,2})?') OR TRY_CAST(t_price AS DECIMAL(12,2)) IS NULL
         THEN 'not a decimal(12,2)' END AS r_price,
    CASE WHEN t_amount IS NULL OR t_amount = '' THEN 'required field is null'
         WHEN NOT regexp_full_match(t_amount, '-?[0-9]+(\.[0-9]{1,2})?') OR TRY_CAST(t_amount AS DECIMAL(12,2)) IS NULL
         THEN 'not a decimal(12,2)' END AS r_amount
  FROM r
), lines AS (
  SELECT *,
    CASE WHEN r_oid IS NULL THEN TRY_CAST(t_oid AS BIGINT) END AS v_order_id,
    CASE WHEN r_item IS NULL THEN TRY_CAST(t_item AS INTEGER) END AS v_item_no,
    CASE WHEN r_qty IS NULL THEN TRY_CAST(split_part(t_qty, '.', 1) AS BIGINT) END AS v_quantity,
    CASE WHEN r_price IS NULL THEN TRY_CAST(t_price AS DECIMAL(12,2)) END AS v_unit_price,
    CASE WHEN r_amount IS NULL THEN TRY_CAST(t_amount AS DECIMAL(12,2)) END AS v_amount,
    nullif(concat_ws('; ',
      CASE WHEN r_oid IS NOT NULL THEN 'order_id: ' || r_oid END,
      CASE WHEN r_item IS NOT NULL THEN 'item_no: ' || r_item END,
      CASE WHEN r_qty IS NOT NULL THEN 'quantity: ' || r_qty END,
      CASE WHEN r_price IS NOT NULL THEN 'unit_price: ' || r_price END,
      CASE WHEN r_amount IS NOT NULL THEN 'amount: ' || r_amount END), '') AS v_error
  FROM v
)
"""

VALIDATE_ORDER_LINES = _CHECKED_LINES + """
SELECT file_path, row_no, v_order_id AS order_id, v_item_no AS item_no, sku, v_quantity AS quantity,
       v_unit_price AS unit_price, v_amount AS amount, extracted_at, v_error AS error_message
FROM lines
"""

INGEST_ORDER_LINES_BATCH = _CHECKED_LINES + """
SELECT v_order_id AS order_id, v_item_no AS item_no, sku, v_quantity AS quantity, v_unit_price AS unit_price,
       v_amount AS amount, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY v_order_id, v_item_no
        ORDER BY extracted_at DESC, file_path DESC, row_no DESC) AS rn FROM lines WHERE v_error IS NULL)
WHERE rn = 1
"""

IDEMPOTENCY_KEY_LINES = """
SELECT DISTINCT TRY_CAST(trim(order_id) AS BIGINT) AS order_id, TRY_CAST(trim(item_no) AS INTEGER) AS item_no,
  sha256(CAST(TRY_CAST(trim(order_id) AS BIGINT) AS VARCHAR) || '|' || CAST(TRY_CAST(trim(item_no) AS INTEGER) AS VARCHAR))
    AS idempotency_key
FROM order_line_records
WHERE regexp_full_match(trim(order_id), '[0-9]+') AND regexp_full_match(trim(item_no), '[0-9]+')
  AND TRY_CAST(trim(order_id) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(item_no) AS INTEGER) IS NOT NULL
"""

LINE_TOTALS = r"""
, l AS (
  SELECT TRY_CAST(trim(order_id) AS BIGINT) AS oid, TRY_CAST(trim(item_no) AS INTEGER) AS item,
         TRY_CAST(trim(amount) AS DECIMAL(12,2)) AS amt, extracted_at, file_path, row_no
  FROM order_line_records
  WHERE regexp_full_match(trim(order_id), '[0-9]+') AND regexp_full_match(trim(item_no), '[0-9]+')
    AND regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]{1,2})?')
), ll AS (
  SELECT oid, sum(amt) AS lines_total, count(*) AS line_count FROM (
    SELECT *, row_number() OVER (PARTITION BY oid, item ORDER BY extracted_at DESC, file_path DESC, row_no DESC) AS rn
    FROM l WHERE oid IS NOT NULL AND item IS NOT NULL AND amt IS NOT NULL) WHERE rn = 1 GROUP BY oid
)
"""

LOAD_RECONCILED_ORDERS = CHECKED_ORDERS + LINE_TOTALS + """
SELECT w.v_order_id AS order_id, w.v_total AS total, CAST(ll.lines_total AS DECIMAL(22,2)) AS lines_total,
  CASE WHEN ll.lines_total <> w.v_total THEN 'TransformError' WHEN t.updated_at > w.updated_at THEN 'stale'
       WHEN t.order_id IS NOT NULL THEN 'updated' ELSE 'inserted' END AS outcome
FROM winners w LEFT JOIN ll ON ll.oid = w.v_order_id LEFT JOIN target_orders t ON t.order_id = w.v_order_id
"""

RECONCILE_ORDER_TOTALS = CHECKED_ORDERS + r"""
, headers AS (
  SELECT v_order_id AS order_id, v_total AS total FROM (
    SELECT *, row_number() OVER (PARTITION BY v_order_id
      ORDER BY updated_at DESC, extracted_at DESC, file_path DESC, line_no DESC) AS rn
    FROM checked WHERE v_error IS NULL) WHERE rn = 1
)
""" + LINE_TOTALS + """
SELECT h.order_id, h.total, CAST(ll.lines_total AS DECIMAL(22,2)) AS lines_total, coalesce(ll.line_count, 0) AS line_count,
  CASE WHEN ll.lines_total IS NULL THEN 'no_lines' WHEN h.total = ll.lines_total THEN 'match' ELSE 'mismatch' END AS status
FROM headers h LEFT JOIN ll ON ll.oid = h.order_id
"""

ORPHAN_LINE_RECORDS = """
WITH l AS (
  SELECT TRY_CAST(trim(order_id) AS BIGINT) AS order_id, extracted_at FROM order_line_records
  WHERE regexp_full_match(trim(order_id), '[0-9]+')
), known AS (
  SELECT order_id FROM target_orders
  UNION SELECT TRY_CAST(trim(order_id) AS BIGINT) FROM order_records WHERE regexp_full_match(trim(order_id), '[0-9]+')
)
SELECT order_id, count(*) AS line_rows, min(extracted_at) AS first_extracted_at
FROM l WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM known WHERE order_id IS NOT NULL)
GROUP BY order_id
"""

_POINT = "try_strptime(value, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])"

EXTRACT_SINCE_RESUME_POINT = f"""
SELECT o.source_name, o.file_path, o.line_no, o.extracted_at, o.order_id, o.updated_at
FROM order_records o LEFT JOIN resume_points r ON r.source_name = o.source_name
WHERE r.value IS NULL OR o.updated_at > CAST({_POINT} AS TIMESTAMP)
"""

EXTRACT_SINCE_NUMERIC_CURSOR = """
SELECT batch_no, count(*) AS rows FROM order_line_records
WHERE batch_no > coalesce((SELECT CAST(value AS BIGINT) FROM resume_points WHERE source_name = 'shop_lines'), -9223372036854775808)
GROUP BY batch_no
"""

LATE_ARRIVALS = f"""
WITH p AS (SELECT source_name, CAST({_POINT} AS TIMESTAMP) AS pt FROM resume_points
           WHERE source_name IN (SELECT DISTINCT source_name FROM order_records))
SELECT o.source_name, o.file_path, o.line_no, o.order_id, o.updated_at, o.extracted_at,
  epoch_us(o.extracted_at - o.updated_at) / 1000000.0 AS lag_seconds
FROM order_records o JOIN p ON p.source_name = o.source_name
WHERE o.updated_at <= p.pt AND o.extracted_at > p.pt
"""

RESUME_LAG = f"""
WITH p AS (SELECT source_name, value, CAST({_POINT} AS TIMESTAMP) AS pt FROM resume_points)
SELECT o.source_name, any_value(p.value) AS resume_value, max(o.updated_at) AS max_updated_at,
  count(*) FILTER (WHERE p.pt IS NULL OR o.updated_at > p.pt) AS pending_rows,
  count(DISTINCT CASE WHEN p.pt IS NULL OR o.updated_at > p.pt THEN trim(o.order_id) END) AS pending_orders,
  epoch_us(max(o.updated_at) - any_value(p.pt)) / 1000000.0 AS lag_seconds
FROM order_records o LEFT JOIN p ON p.source_name = o.source_name GROUP BY o.source_name
"""

NEW_FEED_FILES_SINCE = f"""
SELECT f.path, f.source_name, f.received_at
FROM feed_files f LEFT JOIN resume_points r ON r.source_name = f.source_name
WHERE r.value IS NULL OR f.received_at > CAST({_POINT} AS TIMESTAMP)
"""

DUPLICATE_FEED_FILES = """
WITH g AS (
  SELECT content, count(*) AS copies, arg_min(path, (received_at, path)) AS first_path
  FROM feed_files GROUP BY content HAVING count(*) >= 2
)
SELECT f.path, f.source_name, f.received_at, g.first_path, g.copies FROM feed_files f JOIN g USING (content)
"""

EXTRACT_SOURCE_BY_NAME = """
WITH names AS (SELECT source_name FROM feed_files UNION SELECT source_name FROM order_records),
known AS (SELECT string_agg(source_name, ', ' ORDER BY source_name COLLATE C) AS k FROM feed_sources)
SELECT n.source_name, s.source_name IS NOT NULL AS known, s.format, s.enabled,
  CASE WHEN s.source_name IS NULL THEN 'No extractor registered as ''' || n.source_name || '''. Available: '
       || coalesce((SELECT k FROM known), '(none registered)') || '.' END AS message
FROM names n LEFT JOIN feed_sources s ON s.source_name = n.source_name
WHERE n.source_name IS NOT NULL
"""

VALIDATE_SOURCE_CONFIG = f"""
WITH j AS (
  SELECT coalesce(f.source_name, r.source_name) AS source_name, f.source_name IS NOT NULL AS conf, f.*, r.value
  FROM feed_sources f FULL OUTER JOIN resume_points r ON r.source_name = f.source_name
), p AS (
  SELECT source_name, list_sort(list_filter([
    CASE WHEN conf AND max_attempts IS NOT NULL AND max_attempts <= 0 THEN 'bad_max_attempts' END,
    CASE WHEN conf AND base_delay_s IS NOT NULL AND base_delay_s <= 0 THEN 'bad_base_delay' END,
    CASE WHEN conf AND NOT coalesce(format IN ('csv', 'jsonl', 'records'), false) THEN 'bad_format' END,
    CASE WHEN conf AND NOT coalesce(cursor_type IN ('timestamp', 'bigint'), false) THEN 'bad_cursor_type' END,
    CASE WHEN conf AND coalesce(len(key_fields), 0) = 0 THEN 'no_key_fields' END,
    CASE WHEN conf AND coalesce(len(encodings), 0) = 0 THEN 'no_encodings' END,
    CASE WHEN NOT conf AND value IS NOT NULL THEN 'unknown_source' END,
    CASE WHEN conf AND value IS NOT NULL AND (
      (cursor_type = 'timestamp' AND NOT (regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
                                          AND {_POINT} IS NOT NULL))
      OR (cursor_type = 'bigint' AND NOT regexp_full_match(value, '-?[0-9]+'))) THEN 'bad_resume_point' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM j
)
SELECT source_name, problems, len(problems) = 0 AS valid FROM p
"""

# Letters of one load at run 'run-20250401T0000', read back from the store.
WRITE_DEAD_LETTERS = CHECKED_ORDERS + """
SELECT DISTINCT source_name, order_id, customer_id, status, total, currency, order_date, updated_at,
  CASE WHEN v_error IS NOT NULL THEN 'validate' ELSE 'transform' END AS stage, outcome_error AS error_type,
  'run-20250401T0000' AS run_id, 1 AS attempts, TIMESTAMP '2025-04-01 00:00:00' AS failed_at
FROM checked WHERE outcome_error IS NOT NULL
"""

_TS_TEXT = "regexp_replace(regexp_replace(strftime({0}, '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\\.$', '')"

ADVANCE_RESUME_POINTS = f"""
WITH newest AS (
  SELECT o.source_name, {_TS_TEXT.format('max(o.updated_at)')} AS value FROM order_records o
  LEFT JOIN resume_points r ON r.source_name = o.source_name
  WHERE o.source_name IN (SELECT source_name FROM feed_sources WHERE enabled AND location = 'order_records')
    AND (r.value IS NULL OR o.updated_at > CAST({_POINT} AS TIMESTAMP))
  GROUP BY o.source_name
  UNION ALL
  SELECT f.source_name, {_TS_TEXT.format('max(f.received_at)')} FROM feed_files f
  LEFT JOIN resume_points r ON r.source_name = f.source_name
  WHERE f.source_name IN (SELECT source_name FROM feed_sources WHERE enabled AND location = 'feed_files')
    AND (r.value IS NULL OR f.received_at > CAST({_POINT} AS TIMESTAMP))
  GROUP BY f.source_name
  UNION ALL
  SELECT 'shop_lines', CAST(max(batch_no) AS VARCHAR) FROM order_line_records
  WHERE batch_no > coalesce((SELECT CAST(value AS BIGINT) FROM resume_points WHERE source_name = 'shop_lines'), -1)
  HAVING count(*) > 0
)
SELECT coalesce(n.source_name, r.source_name) AS source_name, coalesce(n.value, r.value) AS value
FROM newest n FULL OUTER JOIN resume_points r ON r.source_name = n.source_name
"""

INGEST_ORDERS_INCREMENTAL = f"""
WITH newest AS (
  SELECT o.source_name, {_TS_TEXT.format('max(o.updated_at)')} AS value FROM order_records o
  LEFT JOIN resume_points r ON r.source_name = o.source_name
  WHERE o.source_name IN ('shop_api', 'marketplace') AND (r.value IS NULL OR o.updated_at > CAST({_POINT} AS TIMESTAMP))
  GROUP BY o.source_name
)
SELECT coalesce(n.source_name, r.source_name) AS source_name, coalesce(n.value, r.value) AS value
FROM newest n FULL OUTER JOIN resume_points r ON r.source_name = n.source_name
"""
