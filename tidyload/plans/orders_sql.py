"""What the order jobs compute, stated as DuckDB SQL over the input tables
registered as views under their table names.  Tests run these and compare."""

# Raw order records with each field checked, typed, normalized and ruled.
CHECKED_ORDERS = r"""
WITH r AS (
  SELECT *, trim(order_id) AS t_oid, nullif(trim(customer_id), '') AS t_cid, trim(status) AS t_st,
         trim(total) AS t_tot, trim(order_date) AS t_od
  FROM order_records
), v AS (
  SELECT *,
    CASE WHEN t_oid IS NULL OR t_oid = '' THEN 'required field is null'
         WHEN NOT regexp_full_match(t_oid, '[0-9]+') OR TRY_CAST(t_oid AS BIGINT) IS NULL THEN 'not a bigint' END AS r_oid,
    CASE WHEN t_cid IS NOT NULL AND (NOT regexp_full_match(t_cid, '[0-9]+') OR TRY_CAST(t_cid AS BIGINT) IS NULL)
         THEN 'not a bigint' END AS r_cid,
    CASE WHEN t_st IS NULL OR t_st = '' THEN 'required field is null' END AS r_st,
    CASE WHEN t_tot IS NULL OR t_tot = '' THEN 'required field is null'
         WHEN NOT regexp_full_match(t_tot, '-?[0-9]+(\.[0-9]{1,2})?') OR TRY_CAST(t_tot AS DECIMAL(12,2)) IS NULL
         THEN 'not a decimal(12,2)' END AS r_tot,
    CASE WHEN t_od IS NULL OR t_od = '' THEN 'required field is null'
         WHEN NOT regexp_full_match(t_od, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(t_od, '%Y-%m-%d') IS NULL
         THEN 'not a date' END AS r_od
  FROM r
), c AS (
  SELECT *,
    CASE WHEN r_oid IS NULL THEN TRY_CAST(t_oid AS BIGINT) END AS v_order_id,
    CASE WHEN r_cid IS NULL THEN TRY_CAST(t_cid AS BIGINT) END AS v_customer_id,
    CASE WHEN r_tot IS NULL THEN TRY_CAST(t_tot AS DECIMAL(12,2)) END AS v_total,
    CASE WHEN r_od IS NULL THEN CAST(try_strptime(t_od, '%Y-%m-%d') AS DATE) END AS v_order_date,
    upper(trim(status)) AS n_status, upper(trim(currency)) AS n_currency,
    nullif(concat_ws('; ',
      CASE WHEN r_oid IS NOT NULL THEN 'order_id: ' || r_oid END,
      CASE WHEN r_cid IS NOT NULL THEN 'customer_id: ' || r_cid END,
      CASE WHEN r_st IS NOT NULL THEN 'status: ' || r_st END,
      CASE WHEN r_tot IS NOT NULL THEN 'total: ' || r_tot END,
      CASE WHEN r_od IS NOT NULL THEN 'order_date: ' || r_od END), '') AS v_error
  FROM v
), k AS (
  SELECT *,
    list_sort(list_filter([
      CASE WHEN NOT coalesce(upper(trim(status)) IN ('PENDING','PAID','SHIPPED','DELIVERED','CANCELLED','REFUNDED'), false) THEN 'known_status' END,
      CASE WHEN NOT coalesce(v_total > 0, false) THEN 'total_positive' END], lambda x: x IS NOT NULL)) AS failed_rules
  FROM c
), checked AS (
  SELECT *,
    CASE WHEN v_error IS NOT NULL THEN 'ValidationError' WHEN len(failed_rules) > 0 THEN 'TransformError' END AS outcome_error,
    CASE WHEN t_tot IS NOT NULL AND regexp_full_match(t_tot, '-?[0-9]+(\.[0-9]{1,2})?')
         THEN CAST(TRY_CAST(t_tot AS DECIMAL(38,2)) * 100 AS BIGINT) END AS cents
  FROM k
), ok AS (
  SELECT * FROM checked WHERE outcome_error IS NULL
), winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY v_order_id
                                 ORDER BY updated_at DESC, extracted_at DESC, file_path DESC, line_no DESC) AS rn,
           count(*) OVER (PARTITION BY v_order_id) AS versions
    FROM ok) WHERE rn = 1
)
"""

VALIDATE_ORDER_RECORDS = CHECKED_ORDERS + """
SELECT file_path, line_no, extracted_at, source_name, v_order_id AS order_id, v_customer_id AS customer_id,
       status, v_total AS total, currency, v_order_date AS order_date, updated_at, v_error AS error_message
FROM checked
"""

TRANSFORM_ORDERS = CHECKED_ORDERS + """
SELECT file_path, line_no, extracted_at, source_name, v_order_id AS order_id, v_customer_id AS customer_id,
       n_status AS status, v_total AS total, n_currency AS currency, v_order_date AS order_date, updated_at
FROM checked WHERE v_error IS NULL
"""

CHECK_ORDER_RULES = CHECKED_ORDERS + """
SELECT file_path, line_no, extracted_at, v_order_id AS order_id, failed_rules,
       CASE WHEN len(failed_rules) > 0 THEN 'TransformError' END AS error_type
FROM checked WHERE v_error IS NULL
"""

LATEST_ORDER_VERSION = CHECKED_ORDERS + """
SELECT v_order_id AS order_id, v_customer_id AS customer_id, n_status AS status, v_total AS total,
       n_currency AS currency, v_order_date AS order_date, updated_at, extracted_at, file_path, line_no, versions
FROM winners
"""

SUPERSEDED_VERSIONS = CHECKED_ORDERS + """
SELECT o.file_path, o.line_no, o.extracted_at, o.updated_at, o.v_order_id AS order_id,
       w.file_path AS win_file_path, w.line_no AS win_line_no, w.extracted_at AS win_extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY v_order_id
        ORDER BY updated_at DESC, extracted_at DESC, file_path DESC, line_no DESC) AS rn FROM ok) o
JOIN winners w ON w.v_order_id = o.v_order_id
WHERE o.rn > 1
"""

# Outcome of each input row of one load against target_orders.
_ROW_OUTCOMES = """
, row_outcomes AS (
  SELECT c.source_name, c.cents,
    CASE WHEN c.outcome_error IS NOT NULL THEN c.outcome_error
         WHEN c.rn > 1 THEN 'superseded'
         WHEN t.order_id IS NULL THEN 'inserted'
         WHEN t.updated_at > c.updated_at THEN 'superseded'
         ELSE 'updated' END AS outcome
  FROM (SELECT *, row_number() OVER (PARTITION BY outcome_error IS NULL, v_order_id
          ORDER BY updated_at DESC, extracted_at DESC, file_path DESC, line_no DESC) AS rn FROM checked) c
  LEFT JOIN target_orders t ON t.order_id = c.v_order_id AND c.outcome_error IS NULL
)
"""

INGEST_ORDERS_OUTCOMES = CHECKED_ORDERS + _ROW_OUTCOMES + """
SELECT outcome, count(*) AS rows, CAST(sum(cents) AS BIGINT) AS amount_cents FROM row_outcomes GROUP BY outcome
"""

LOAD_OUTCOME_COUNTS = CHECKED_ORDERS + _ROW_OUTCOMES + """
SELECT source_name, count(*) AS input_rows,
       count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
       count(*) FILTER (WHERE outcome = 'updated') AS updated,
       count(*) FILTER (WHERE outcome = 'superseded') AS superseded,
       count(*) FILTER (WHERE outcome LIKE '%Error') AS rejected,
       count(*) FILTER (WHERE outcome IN ('inserted', 'updated')) AS written
FROM row_outcomes GROUP BY source_name
"""

ORDER_CHANGE_SET = CHECKED_ORDERS + """
, j AS (
  SELECT w.v_order_id AS order_id, t.order_id AS t_id, t.updated_at AS t_up, w.updated_at AS w_up,
    list_filter([
      CASE WHEN w.n_currency IS DISTINCT FROM t.currency THEN 'currency' END,
      CASE WHEN w.v_customer_id IS DISTINCT FROM t.customer_id THEN 'customer_id' END,
      CASE WHEN w.v_order_date IS DISTINCT FROM t.order_date THEN 'order_date' END,
      CASE WHEN w.n_status IS DISTINCT FROM t.status THEN 'status' END,
      CASE WHEN w.v_total IS DISTINCT FROM t.total THEN 'total' END,
      CASE WHEN w.updated_at IS DISTINCT FROM t.updated_at THEN 'updated_at' END], lambda x: x IS NOT NULL) AS diffs
  FROM winners w LEFT JOIN target_orders t ON t.order_id = w.v_order_id
)
SELECT order_id,
  CASE WHEN t_id IS NULL THEN 'insert' WHEN t_up > w_up THEN 'stale' WHEN len(diffs) > 0 THEN 'update' ELSE 'unchanged' END AS change,
  CASE WHEN t_id IS NOT NULL AND NOT t_up > w_up THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j
"""

# The destination after one load at run_at 2025-04-01 00:00:00.
INGEST_ORDERS_BATCH = CHECKED_ORDERS + """
, m AS (
  SELECT w.v_order_id AS w_id, w.v_customer_id, w.n_status, w.v_total, w.n_currency, w.v_order_date,
         w.updated_at AS w_updated_at, w.source_name AS w_source, t.*,
         w.v_order_id IS NOT NULL AND (t.order_id IS NULL OR NOT t.updated_at > w.updated_at) AS take
  FROM winners w FULL OUTER JOIN target_orders t ON t.order_id = w.v_order_id
)
SELECT coalesce(w_id, order_id) AS order_id,
  CASE WHEN take THEN v_customer_id ELSE customer_id END AS customer_id,
  CASE WHEN take THEN n_status ELSE status END AS status,
  CASE WHEN take THEN v_total ELSE total END AS total,
  CASE WHEN take THEN n_currency ELSE currency END AS currency,
  CASE WHEN take THEN v_order_date ELSE order_date END AS order_date,
  CASE WHEN take THEN w_updated_at ELSE updated_at END AS updated_at,
  CASE WHEN take THEN TIMESTAMP '2025-04-01 00:00:00' ELSE loaded_at END AS loaded_at,
  CASE WHEN take THEN w_source ELSE source_name END AS source_name
FROM m
"""

KEY_VARIANTS_AUDIT = """
WITH n AS (
  SELECT order_id AS raw, TRY_CAST(trim(order_id) AS BIGINT) AS oid FROM order_records
  WHERE regexp_full_match(trim(order_id), '[0-9]+')
)
SELECT oid AS order_id, count(DISTINCT raw) AS variants, count(*) AS rows, list_sort(list_distinct(list(raw))) AS raw_texts
FROM n WHERE oid IS NOT NULL GROUP BY oid HAVING count(DISTINCT raw) >= 2
"""

IDEMPOTENCY_KEY_ORDERS = """
SELECT DISTINCT TRY_CAST(trim(order_id) AS BIGINT) AS order_id,
       sha256(CAST(TRY_CAST(trim(order_id) AS BIGINT) AS VARCHAR)) AS idempotency_key
FROM order_records WHERE regexp_full_match(trim(order_id), '[0-9]+') AND TRY_CAST(trim(order_id) AS BIGINT) IS NOT NULL
"""

VALIDATION_ERROR_BREAKDOWN = CHECKED_ORDERS + """
, long AS (
  SELECT source_name, 'order_id' AS field, r_oid AS reason FROM checked
  UNION ALL SELECT source_name, 'customer_id', r_cid FROM checked
  UNION ALL SELECT source_name, 'status', r_st FROM checked
  UNION ALL SELECT source_name, 'total', r_tot FROM checked
  UNION ALL SELECT source_name, 'order_date', r_od FROM checked
)
SELECT source_name, field, reason, count(*) AS failures FROM long WHERE reason IS NOT NULL GROUP BY ALL
"""

FILE_ERROR_RATES = CHECKED_ORDERS + """
SELECT source_name, file_path, count(*) AS rows, count(outcome_error) AS rejected,
       count(outcome_error) / count(*) AS reject_ratio
FROM checked GROUP BY source_name, file_path
"""

ORDER_STATUS_HISTORY = CHECKED_ORDERS + """
, one AS (
  SELECT v_order_id AS order_id, n_status AS status, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY v_order_id, updated_at
                                 ORDER BY extracted_at DESC, file_path DESC, line_no DESC) AS nth FROM ok)
  WHERE nth = 1
), marked AS (
  SELECT *, CASE WHEN status IS DISTINCT FROM lag(status) OVER w THEN 1 ELSE 0 END AS starts
  FROM one WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY order_id ORDER BY updated_at) AS run FROM marked
), periods AS (
  SELECT order_id, run, min(status) AS status, min(updated_at) AS valid_from, count(*) AS versions
  FROM numbered GROUP BY order_id, run
)
SELECT order_id, status, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY run) AS valid_to, versions
FROM periods
"""
