"""What the jobs over order histories, line items and stored dates compute, as DuckDB SQL."""

from tidyload.plans.orders_sql import CHECKED_ORDERS

CHECK_STATUS_ORDER = CHECKED_ORDERS + """
, versions AS (
  SELECT v_order_id AS order_id, updated_at, n_status AS status,
    CASE n_status WHEN 'PENDING' THEN 0 WHEN 'PAID' THEN 1 WHEN 'SHIPPED' THEN 2 WHEN 'DELIVERED' THEN 3 ELSE 4 END AS place
  FROM ok QUALIFY row_number() OVER (PARTITION BY v_order_id, updated_at ORDER BY extracted_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT v.order_id, v.updated_at, v.status, arg_min(e.status, e.updated_at) AS forbidden_by, min(e.updated_at) AS forbidden_since
FROM versions v JOIN versions e ON e.order_id = v.order_id AND e.updated_at < v.updated_at AND e.place > v.place AND v.place < 4
GROUP BY v.order_id, v.updated_at, v.status
"""

EXPLAIN_TOTAL_MISMATCHES = CHECKED_ORDERS + r"""
, l AS (
  SELECT TRY_CAST(trim(order_id) AS BIGINT) AS oid,
    CASE WHEN regexp_full_match(trim(item_no), '[0-9]+') THEN TRY_CAST(trim(item_no) AS BIGINT) END AS item,
    CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(amount) AS DECIMAL(12,2)) END AS amount,
    TRY_CAST(trim(quantity) AS DECIMAL(15,3)) * TRY_CAST(trim(unit_price) AS DECIMAL(15,3)) AS product, extracted_at, file_path, row_no
  FROM order_line_records WHERE regexp_full_match(trim(order_id), '[0-9]+')
), readable AS (
  SELECT * FROM l WHERE item IS NOT NULL AND amount IS NOT NULL
), cur AS (
  SELECT * FROM readable QUALIFY row_number() OVER (PARTITION BY oid, item ORDER BY extracted_at DESC, file_path DESC, row_no DESC) = 1
), wrong AS (
  SELECT w.v_order_id AS order_id, any_value(w.v_total) - sum(c.amount) AS difference
  FROM winners w JOIN cur c ON c.oid = w.v_order_id GROUP BY 1 HAVING any_value(w.v_total) <> sum(c.amount)
), single_or_two AS (
  SELECT oid, amount AS value FROM cur
  UNION ALL SELECT a.oid, a.amount + b.amount FROM cur a JOIN cur b ON a.oid = b.oid AND a.item < b.item
)
SELECT order_id, CAST(difference AS DECIMAL(22,2)) AS difference,
  CASE
    WHEN EXISTS (SELECT 1 FROM readable r JOIN cur c ON c.oid = r.oid AND c.item = r.item WHERE r.oid = w.order_id AND r.amount - c.amount = w.difference) THEN 'outdated'
    WHEN EXISTS (SELECT 1 FROM l WHERE l.oid = w.order_id AND (item IS NULL OR amount IS NULL) AND product = w.difference) THEN 'unread'
    WHEN EXISTS (SELECT 1 FROM single_or_two s WHERE s.oid = w.order_id AND s.value = w.difference) THEN 'doubled'
    WHEN EXISTS (SELECT 1 FROM single_or_two s WHERE s.oid = w.order_id AND -s.value = w.difference) THEN 'surplus'
    ELSE 'unexplained' END AS explanation
FROM wrong w
"""

UPDATE_ORDERS_BY_DATE = CHECKED_ORDERS + """
, points AS (
  SELECT source_name, CAST(try_strptime(value, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP) AS at FROM resume_points
), fresh AS (
  SELECT o.* FROM ok o LEFT JOIN points p ON p.source_name = o.source_name WHERE p.source_name IS NULL OR o.updated_at > p.at
  QUALIFY row_number() OVER (PARTITION BY v_order_id ORDER BY updated_at DESC, extracted_at DESC, file_path DESC, line_no DESC) = 1
), written AS (
  SELECT f.v_order_id AS order_id, f.v_order_date AS order_date, t.order_date AS old_date
  FROM fresh f LEFT JOIN target_orders t ON t.order_id = f.v_order_id WHERE t.order_id IS NULL OR NOT t.updated_at > f.updated_at
), counts AS (
  SELECT order_date, 0 AS orders, 0 AS written, 0 AS moved_away FROM target_orders
  UNION ALL SELECT order_date, 1, 0, 0 FROM target_orders WHERE order_id NOT IN (SELECT order_id FROM written)
  UNION ALL SELECT order_date, 1, 1, 0 FROM written
  UNION ALL SELECT old_date, 0, 0, 1 FROM written WHERE old_date <> order_date
)
SELECT order_date, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(written) AS BIGINT) AS written, CAST(sum(moved_away) AS BIGINT) AS moved_away,
  sum(written) > 0 OR sum(moved_away) > 0 AS changed
FROM counts GROUP BY order_date
"""

DAILY_RUNS_WITH_LATE_RECORDS = CHECKED_ORDERS + """
, once AS (
  SELECT *, CAST(extracted_at AS DATE) AS day FROM checked
  QUALIFY row_number() OVER (PARTITION BY extracted_at, file_path, line_no) = 1
), days AS (
  SELECT source_name, day, max(updated_at) AS newest FROM once GROUP BY ALL
), seen AS (
  SELECT source_name, day, max(newest) OVER (PARTITION BY source_name ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM days
), best AS (
  SELECT * FROM once WHERE outcome_error IS NULL
  QUALIFY row_number() OVER (PARTITION BY v_order_id, day ORDER BY updated_at DESC, extracted_at DESC, file_path DESC, line_no DESC) = 1
), written AS (
  SELECT b.source_name, b.day FROM best b LEFT JOIN target_orders t ON t.order_id = b.v_order_id
  WHERE (t.order_id IS NULL OR NOT t.updated_at > b.updated_at) AND NOT EXISTS (
    SELECT 1 FROM best e WHERE e.v_order_id = b.v_order_id AND e.day < b.day
      AND (e.updated_at, e.extracted_at, e.file_path, e.line_no) > (b.updated_at, b.extracted_at, b.file_path, b.line_no))
), counts AS (
  SELECT source_name, day, count(*) AS written FROM written GROUP BY ALL
)
SELECT o.day AS run_day, o.source_name, count(*) AS records, count(*) FILTER (o.updated_at <= s.before) AS late,
  count(*) FILTER (o.outcome_error IS NOT NULL) AS rejected, coalesce(any_value(c.written), 0) AS written
FROM once o JOIN seen s ON s.source_name = o.source_name AND s.day = o.day
LEFT JOIN counts c ON c.source_name = o.source_name AND c.day = o.day
GROUP BY ALL
"""

ORDER_TOTALS = CHECKED_ORDERS + """
SELECT v_order_date AS order_date, n_status AS status, n_currency AS currency, count(*) AS orders, CAST(sum(v_total) AS DECIMAL(22,2)) AS amount
FROM winners GROUP BY ALL
"""

RELEASE_RECONCILED_ORDERS = CHECKED_ORDERS + r"""
, l AS (
  SELECT TRY_CAST(trim(order_id) AS BIGINT) AS oid, TRY_CAST(trim(item_no) AS BIGINT) AS item,
    TRY_CAST(trim(amount) AS DECIMAL(12,2)) AS amount, extracted_at, file_path, row_no
  FROM order_line_records WHERE regexp_full_match(trim(order_id), '[0-9]+') AND regexp_full_match(trim(item_no), '[0-9]+')
    AND regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]{1,2})?')
), moments AS (
  SELECT v_order_id AS oid, extracted_at AS moment FROM ok WHERE v_order_id IN (SELECT oid FROM l)
  UNION SELECT oid, extracted_at FROM l WHERE oid IN (SELECT v_order_id FROM ok)
), known_total AS (
  SELECT m.oid, m.moment, arg_max(o.v_total, (o.updated_at, o.extracted_at, o.file_path, o.line_no)) AS total
  FROM moments m JOIN ok o ON o.v_order_id = m.oid AND o.extracted_at <= m.moment GROUP BY m.oid, m.moment
), known_lines AS (
  SELECT m.oid, m.moment, l.item, arg_max(l.amount, (l.extracted_at, l.file_path, l.row_no)) AS amount
  FROM moments m JOIN l ON l.oid = m.oid AND l.extracted_at <= m.moment GROUP BY m.oid, m.moment, l.item
), sums AS (
  SELECT oid, moment, sum(amount) AS amount FROM known_lines GROUP BY oid, moment
), released AS (
  SELECT t.oid, min(t.moment) AS released_at, arg_min(t.total, t.moment) AS released_total
  FROM known_total t JOIN sums s ON s.oid = t.oid AND s.moment = t.moment AND s.amount = t.total GROUP BY t.oid
)
SELECT o.v_order_id AS order_id, min(o.extracted_at) AS first_seen, any_value(r.released_at) AS released_at, any_value(r.released_total) AS released_total
FROM ok o LEFT JOIN released r ON r.oid = o.v_order_id GROUP BY o.v_order_id
"""
