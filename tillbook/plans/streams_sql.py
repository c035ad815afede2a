"""DuckDB reference SQL for the streaming jobs' output tables after the entire feed is processed."""

from tillbook.plans.customers_sql import SEGMENTED_LINES
from tillbook.plans.dashboard_sql import LIVE_FEED
from tillbook.plans.inputs_sql import CLEAN_COLUMNS, LINES, build_segment_ctes
from tillbook.plans.revenue_sql import DAILY_REVENUE

STREAM_CLEAN_LINES = f"{LINES} SELECT {CLEAN_COLUMNS} FROM live"

STREAM_WITH_REFRESH = f"""{LINES}
SELECT sale_date, sum(line_total) AS revenue, count(*) AS line_count, (SELECT count(*) FROM live_lines) AS live_rows
FROM lines GROUP BY sale_date
"""

STREAM_DISTINCT_LINES = f"{LINES} SELECT DISTINCT batch_id, {CLEAN_COLUMNS} FROM live"

STREAM_LIVE_FEED = LIVE_FEED

STREAM_DAILY_REVENUE = DAILY_REVENUE

STREAM_TOP_COUNTRIES = f"""{LINES}
SELECT (row_number() OVER (ORDER BY sum(line_total) DESC, country))::INT AS rank_no, country,
       sum(line_total) AS revenue, coalesce(sum(line_total) FILTER (origin = 'live'), 0) AS live_revenue
FROM lines WHERE country IS NOT NULL GROUP BY country QUALIFY rank_no <= 5
"""

STREAM_CUSTOMER_METRICS = f"""{LINES}, {build_segment_ctes("streamed", "live")}
SELECT customer_id, last_purchase, recency, frequency, monetary FROM streamed
"""

STREAM_SEGMENT_REVENUE = f"""{SEGMENTED_LINES}
SELECT sale_date, segment, sum(line_total) AS revenue, count(*) AS line_count
FROM booked WHERE origin = 'live' GROUP BY ALL
"""

STREAM_SLIDING_REVENUE = f"""{LINES}
SELECT country, first_day, first_day + 6 AS last_day, sum(line_total) AS revenue, count(*) AS line_count
FROM (SELECT *, sale_date - unnest(range(7))::INT AS first_day FROM live WHERE country IS NOT NULL) GROUP BY ALL
"""

STREAM_FEED_HEALTH = f"""{LINES}
SELECT arrived_at::DATE AS arrival_date, count(*) AS raw_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (arrived_at::DATE - sale_date > 6) AS late_rows,
       count(*) FILTER (invoice_ts > arrived_at) AS future_rows, max(arrived_at::DATE - sale_date)::INT AS max_delay
FROM parsed WHERE origin = 'live' GROUP BY ALL
"""
