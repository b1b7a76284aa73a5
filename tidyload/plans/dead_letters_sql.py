"""What the dead-letter jobs compute, stated as DuckDB SQL over the input
tables registered as views under their table names.  Tests run these."""

_CLASS = """CASE WHEN error_type IN ('TransientError','ExtractionError','LoadError','CircuitOpenError') THEN 'transient'
     WHEN error_type IN ('PermanentError','DecodingError','ValidationError','TransformError') THEN 'permanent'
     ELSE 'unclassified' END"""

# Latest attempt per letter with its class, retry settings and replay status
# at 2025-04-01 00:00:00.
LETTER_STATUS = f"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dead_letter_id ORDER BY attempts DESC) AS rn FROM dead_letters)
  WHERE rn = 1
), st AS (
  SELECT l.*, {_CLASS} AS failure_class,
         CASE WHEN f.max_attempts > 0 THEN f.max_attempts ELSE 3 END AS max_att,
         CASE WHEN f.base_delay_s > 0 THEN f.base_delay_s ELSE 1.0 END AS base_delay
  FROM latest l LEFT JOIN feed_sources f ON f.source_name = l.source_name
), status AS (
  SELECT *,
    CASE WHEN failure_class = 'transient' AND attempts < max_att
         THEN failed_at + to_microseconds(CAST(round(base_delay * pow(2, attempts - 1) * 1000000) AS BIGINT)) END AS next_due_at
  FROM st
), letters AS (
  SELECT *,
    CASE WHEN failure_class IN ('permanent', 'unclassified') THEN failure_class
         WHEN attempts >= max_att THEN 'exhausted'
         WHEN next_due_at <= TIMESTAMP '2025-04-01 00:00:00' THEN 'due' ELSE 'waiting' END AS status
  FROM status
), payloads AS (
  SELECT *,
    coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.order_id') END AS p_order_id,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.customer_id') END AS p_customer_id,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.status') END AS p_status,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.total') END AS p_total,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.currency') END AS p_currency,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.order_date') END AS p_order_date,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.updated_at') END AS p_updated_at
  FROM letters
), judged AS (
  SELECT *,
    is_object
      AND regexp_full_match(trim(p_order_id), '[0-9]+') AND TRY_CAST(trim(p_order_id) AS BIGINT) IS NOT NULL
      AND (nullif(trim(p_customer_id), '') IS NULL OR (regexp_full_match(trim(p_customer_id), '[0-9]+')
           AND TRY_CAST(trim(p_customer_id) AS BIGINT) IS NOT NULL))
      AND nullif(trim(p_status), '') IS NOT NULL
      AND regexp_full_match(trim(p_total), '-?[0-9]+(\\.[0-9]{{1,2}})?') AND TRY_CAST(trim(p_total) AS DECIMAL(12,2)) IS NOT NULL
      AND regexp_full_match(trim(p_order_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(trim(p_order_date), '%Y-%m-%d') IS NOT NULL
      AS p_valid,
    coalesce(TRY_CAST(trim(p_total) AS DECIMAL(12,2)) > 0, false)
      AND coalesce(upper(trim(p_status)) IN ('PENDING','PAID','SHIPPED','DELIVERED','CANCELLED','REFUNDED'), false) AS p_rules
  FROM payloads
)
"""

CLASSIFY_FAILURES = f"""
SELECT dead_letter_id, attempts, error_type, {_CLASS} AS failure_class FROM dead_letters
"""

REPLAY_STATUS = LETTER_STATUS + """
SELECT dead_letter_id, source_name, error_type, failure_class, attempts, failed_at, next_due_at, status FROM letters
"""

LATEST_DEAD_LETTER_ATTEMPT = """
SELECT l.*, s.attempt_rows, s.first_failed_at FROM (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dead_letter_id ORDER BY attempts DESC) AS rn FROM dead_letters) WHERE rn = 1) l
JOIN (SELECT dead_letter_id, count(DISTINCT attempts) AS attempt_rows, min(failed_at) AS first_failed_at
      FROM dead_letters GROUP BY dead_letter_id) s USING (dead_letter_id)
"""

DEAD_LETTER_SUMMARY = f"""
SELECT source_name, stage, error_type, {_CLASS} AS failure_class, count(*) AS rows,
       count(DISTINCT dead_letter_id) AS letters, max(attempts) AS max_attempts
FROM (SELECT DISTINCT * FROM dead_letters) GROUP BY ALL
"""

RUN_REPORT = f"""
WITH d AS (SELECT *, {_CLASS} AS c FROM (SELECT DISTINCT * FROM dead_letters))
SELECT run_id, count(*) AS rows, count(DISTINCT dead_letter_id) AS letters,
       count(*) FILTER (WHERE c = 'transient') AS transient, count(*) FILTER (WHERE c = 'permanent') AS permanent,
       count(*) FILTER (WHERE c = 'unclassified') AS unclassified, count(*) FILTER (WHERE attempts > 1) AS retries,
       min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at
FROM d GROUP BY run_id
"""

FAILURE_BURSTS = """
WITH t AS (
  SELECT DISTINCT * FROM dead_letters
  WHERE error_type IN ('TransientError','ExtractionError','LoadError','CircuitOpenError')
), g AS (
  SELECT *, CASE WHEN lag(failed_at) OVER w IS NULL OR failed_at - lag(failed_at) OVER w > INTERVAL 30 SECOND
                 THEN 1 ELSE 0 END AS brk
  FROM t WINDOW w AS (PARTITION BY source_name ORDER BY failed_at)
), b AS (
  SELECT *, sum(brk) OVER (PARTITION BY source_name ORDER BY failed_at ROWS UNBOUNDED PRECEDING) AS bid FROM g
)
SELECT source_name, min(failed_at) AS burst_start, max(failed_at) AS burst_end, count(*) AS failures,
       count(DISTINCT dead_letter_id) AS letters
FROM b GROUP BY source_name, bid HAVING count(*) >= 5
"""

DEAD_LETTER_BACKLOG_AGE = f"""
WITH l AS (
  SELECT dead_letter_id, arg_max_null(source_name, attempts) AS source_name, arg_max_null(error_type, attempts) AS error_type,
         min(failed_at) AS first_failed_at
  FROM dead_letters GROUP BY dead_letter_id
), b AS (
  SELECT *, {_CLASS} AS failure_class,
    CASE WHEN TIMESTAMP '2025-04-01 00:00:00' - first_failed_at < INTERVAL 1 HOUR THEN 'under_1h'
         WHEN TIMESTAMP '2025-04-01 00:00:00' - first_failed_at < INTERVAL 1 DAY THEN 'under_1d'
         WHEN TIMESTAMP '2025-04-01 00:00:00' - first_failed_at < INTERVAL 7 DAY THEN 'under_7d'
         ELSE 'older' END AS bucket
  FROM l
)
SELECT source_name, failure_class, bucket, count(*) AS letters, min(first_failed_at) AS oldest_failed_at
FROM b GROUP BY ALL
"""

COMPACT_DEAD_LETTERS = """
SELECT DISTINCT * FROM dead_letters
"""

BUILD_REPLAY_BATCH = LETTER_STATUS + """
SELECT dead_letter_id, source_name, attempts, p_order_id AS order_id, p_customer_id AS customer_id, p_status AS status,
       p_total AS total, p_currency AS currency, p_order_date AS order_date, p_updated_at AS updated_at
FROM judged WHERE status = 'due' AND is_object
"""

NEXT_DEAD_LETTER_TABLE = LETTER_STATUS + """
SELECT dead_letter_id, attempts, error_type, failed_at FROM judged WHERE status <> 'due'
UNION ALL
SELECT dead_letter_id, attempts + 1, CASE WHEN p_valid THEN 'TransformError' ELSE 'ValidationError' END,
       TIMESTAMP '2025-04-01 01:00:00'
FROM judged WHERE status = 'due' AND NOT (p_valid AND p_rules)
"""

REPLAY_DEAD_LETTERS = LETTER_STATUS + """
SELECT dead_letter_id, source_name,
  CASE WHEN status = 'due' AND p_valid AND p_rules THEN 'loaded' WHEN status = 'due' THEN 'rejected' ELSE status END AS status,
  attempts
FROM judged
"""

REPLAY_UNTIL_SETTLED = LETTER_STATUS + """
, rounds AS (
  SELECT *, CASE WHEN next_due_at IS NOT NULL THEN greatest(0, CAST(ceil(
       epoch_us(next_due_at - TIMESTAMP '2025-04-01 00:00:00') / 3600000000.0) AS INTEGER)) END AS r
  FROM judged
), stop AS (
  SELECT min(k) AS k FROM range(0, 100000) t(k) WHERE k NOT IN (SELECT r FROM rounds WHERE r IS NOT NULL)
)
SELECT dead_letter_id,
  CASE WHEN r IS NOT NULL AND r < (SELECT k FROM stop) THEN CASE WHEN p_valid AND p_rules THEN 'loaded' ELSE 'permanent' END
       WHEN status IN ('due', 'waiting') THEN 'waiting' ELSE status END AS status,
  CASE WHEN r IS NOT NULL AND r < (SELECT k FROM stop) THEN r END AS round
FROM rounds
"""

DEAD_LETTER_KEY_AUDIT = LETTER_STATUS + """
SELECT dead_letter_id, idempotency_key AS stored_key,
  CASE WHEN is_object AND regexp_full_match(trim(p_order_id), '[0-9]+') AND TRY_CAST(trim(p_order_id) AS BIGINT) IS NOT NULL
       THEN sha256(CAST(TRY_CAST(trim(p_order_id) AS BIGINT) AS VARCHAR)) END AS expected_key,
  coalesce(idempotency_key = CASE WHEN is_object AND regexp_full_match(trim(p_order_id), '[0-9]+')
       THEN sha256(CAST(TRY_CAST(trim(p_order_id) AS BIGINT) AS VARCHAR)) END, false) AS matches
FROM judged WHERE idempotency_key IS NOT NULL
"""

RESOLVE_DEAD_LETTERS_AGAINST_TARGET = LETTER_STATUS + """
, p AS (
  SELECT dead_letter_id, TRY_CAST(trim(p_order_id) AS BIGINT) AS order_id,
         CAST(try_strptime(p_updated_at, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) AS payload_updated_at
  FROM judged
  WHERE is_object AND regexp_full_match(trim(p_order_id), '[0-9]+')
    AND regexp_full_match(p_updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
)
SELECT p.dead_letter_id, p.order_id, p.payload_updated_at, t.updated_at AS target_updated_at,
       coalesce(t.updated_at >= p.payload_updated_at, false) AS resolved
FROM p LEFT JOIN target_orders t ON t.order_id = p.order_id
WHERE p.order_id IS NOT NULL AND p.payload_updated_at IS NOT NULL
"""

REPLAY_DUE_FORECAST = LETTER_STATUS + """
SELECT source_name, date_trunc('hour', next_due_at) AS due_hour, count(*) AS letters, max(attempts) AS max_attempts
FROM letters WHERE status = 'waiting' GROUP BY ALL
"""

REPROCESS_PERMANENT_LETTERS = LETTER_STATUS + """
SELECT dead_letter_id, source_name, error_type AS old_error_type,
  CASE WHEN NOT coalesce(p_valid, false) THEN 'ValidationError'
       WHEN p_rules OR (upper(trim(p_status)) = 'ON_HOLD' AND TRY_CAST(trim(p_total) AS DECIMAL(12,2)) > 0) THEN 'loaded'
       ELSE 'TransformError' END AS outcome
FROM judged WHERE failure_class = 'permanent'
"""
