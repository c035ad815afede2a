"""DuckDB reference SQL that computes the final state of the maintained tables from scratch."""

from tillbook.plans.inputs_sql import LINES, SEGMENTS, build_segment_ctes

REFRESH_TABLES = f"""{SEGMENTS}
SELECT 'clean_transactions' AS table_name, count(*) AS row_count, coalesce(sum(line_total), 0) AS amount FROM lines
UNION ALL SELECT 'daily_revenue', count(*), coalesce(sum(revenue), 0) FROM daily
UNION ALL SELECT 'rfm_segments', count(*), coalesce(sum(monetary), 0) FROM segments
"""

APPEND_LIVE_BATCHES = """
SELECT batch_id, arrived_at, count(*) AS line_count,
       (sum(count(*)) OVER (ORDER BY arrived_at, batch_id))::BIGINT AS table_rows
FROM live_lines GROUP BY batch_id, arrived_at
"""

APPEND_PLAIN_BATCHES = """
SELECT * EXCLUDE (batch_id, arrived_at) FROM (
    FROM live_lines UNION ALL FROM live_lines WHERE arrived_at::DATE = (SELECT max(arrived_at)::DATE FROM live_lines)
)
"""

LIVE_REFRESH_CYCLE = f"""{LINES}, staged AS (
    SELECT *, CASE WHEN origin = 'history' THEN 0
                   WHEN arrived_at::DATE < (SELECT max(arrived_at)::DATE FROM live_lines) THEN 1 ELSE 2 END AS added_in
    FROM parsed
)
SELECT round_no, count(arrived_at) AS live_rows, count(*) FILTER (is_valid) AS clean_rows,
       coalesce(sum(line_total) FILTER (is_valid), 0) AS total_revenue, max(sale_date) FILTER (is_valid) AS last_day,
       count(DISTINCT customer_id) FILTER (is_valid AND origin = 'history') AS scored_customers
FROM (VALUES (0), (1), (2)) refreshes(round_no) LEFT JOIN staged ON added_in <= round_no
GROUP BY ALL
"""

MERGE_DAILY_REVENUE = f"""{LINES}, marked AS (
    SELECT *, coalesce(arrived_at::DATE >= (SELECT max(arrived_at)::DATE - 6 FROM live_lines), false) AS is_new
    FROM lines
)
SELECT sale_date, sum(line_total) FILTER (NOT is_new) AS revenue_before, sum(line_total) AS revenue,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END
           AS change_type
FROM marked GROUP BY ALL
"""

UPSERT_CUSTOMER_METRICS = f"""{LINES}, {build_segment_ctes("everyone", "lines")}, changes AS (
    SELECT customer_id, CASE WHEN bool_and(origin = 'live') THEN 'inserted'
                             WHEN bool_or(origin = 'live') THEN 'updated' ELSE 'unchanged' END AS change_type
    FROM lines GROUP BY ALL
)
SELECT customer_id, last_purchase, frequency, monetary, change_type FROM everyone JOIN changes USING (customer_id)
"""

BACKFILL_LATE_LINES = f"""{LINES}
SELECT sale_month, count(*) AS line_count, sum(line_total) AS revenue,
       count(*) FILTER (arrived_at::DATE - sale_date > 6) AS late_lines
FROM lines GROUP BY ALL
"""

COMPACT_LIVE_TABLE = f"""{LINES}, marked AS (
    SELECT *, arrived_at = min(arrived_at) OVER (PARTITION BY batch_id) AS kept FROM parsed WHERE origin = 'live'
)
SELECT batch_id, min(arrived_at) AS first_arrived_at, count(DISTINCT arrived_at) AS deliveries,
       count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS dropped_rows,
       coalesce(sum(line_total) FILTER (is_valid AND NOT kept), 0) AS dropped_revenue
FROM marked GROUP BY ALL
"""
