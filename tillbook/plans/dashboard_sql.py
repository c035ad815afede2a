"""DuckDB reference SQL for the dashboard queries."""

from tillbook.plans.inputs_sql import CLEAN_COLUMNS, LINES, SEGMENTS

REQUESTS = f"""{LINES}, requests AS (
    SELECT request_id, least(day_a, day_b) AS first_day, greatest(day_a, day_b) AS last_day,
           nullif(country, 'All') AS chosen, view_mode IS NULL OR view_mode = 'Recent (recommended)' AS recent
    FROM (SELECT *, coalesce(start_date, (SELECT min(sale_date) FROM daily)) AS day_a,
                 coalesce(end_date, (SELECT max(sale_date) FROM daily)) AS day_b FROM dashboard_filters)
), selected AS (
    SELECT request_id, country, sum(revenue) AS revenue
    FROM requests JOIN (SELECT country, sale_date, sum(line_total) AS revenue FROM lines GROUP BY ALL)
         ON sale_date BETWEEN first_day AND last_day
    WHERE chosen IS NULL OR chosen = country GROUP BY ALL
)"""

KPI_SUMMARY = f"""{REQUESTS}, shown AS (
    SELECT request_id, sale_date, revenue FROM requests JOIN daily ON sale_date BETWEEN first_day AND last_day
    QUALIFY NOT recent OR sale_date >= max(sale_date) OVER (PARTITION BY request_id) - 90
), figures AS (
    SELECT request_id, coalesce(total, 0)::DOUBLE AS total_revenue, coalesce(mean, 0) AS avg_daily_revenue, peak_day
    FROM requests
    LEFT JOIN (SELECT request_id, sum(revenue) AS total FROM selected GROUP BY ALL) USING (request_id)
    LEFT JOIN (SELECT request_id, avg(revenue) AS mean, first(sale_date ORDER BY revenue DESC, sale_date) AS peak_day
               FROM shown GROUP BY ALL) USING (request_id)
)
SELECT *, printf('$%,d', round_even(total_revenue, 0)::BIGINT) AS total_label,
       CASE WHEN peak_day IS NULL THEN 'N/A' ELSE printf('$%,d', round_even(avg_daily_revenue, 0)::BIGINT) END
           AS avg_label,
       coalesce(peak_day::VARCHAR, 'N/A') AS peak_label
FROM figures
"""

TOP_COUNTRIES = f"""{REQUESTS}
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY revenue DESC, country))::INT AS rank_no,
       country, revenue
FROM selected WHERE country IS NOT NULL QUALIFY rank_no <= 5
"""

HISTORICAL_TREND = f"""{LINES}
SELECT *, CASE WHEN count(*) OVER week = 7 THEN avg(revenue) OVER week END AS moving_avg
FROM daily WHERE sale_date < DATE '2012-01-01' WINDOW week AS (ORDER BY sale_date ROWS 6 PRECEDING)
"""

LIVE_TREND = f"""{LINES}
SELECT *, avg(revenue) OVER (ORDER BY sale_date ROWS 6 PRECEDING) AS moving_avg
FROM daily WHERE sale_date >= (SELECT max(sale_date) - 14 FROM daily)
"""

SEGMENT_COUNTS = f"""{SEGMENTS}
SELECT segment, count(*) AS customers, (row_number() OVER (ORDER BY count(*) DESC, segment))::INT AS rank_no
FROM segments GROUP BY segment
"""

TOP_CUSTOMERS = f"""{SEGMENTS}
SELECT (row_number() OVER (ORDER BY monetary DESC, customer_id))::INT AS rank_no,
       customer_id, recency, frequency, monetary, segment
FROM segments QUALIFY rank_no <= 20
"""

LIVE_FEED = """
SELECT (row_number() OVER (ORDER BY invoicedate DESC NULLS LAST, invoice NULLS FIRST, stockcode NULLS FIRST,
                                    quantity NULLS FIRST, price NULLS FIRST, country NULLS FIRST))::INT AS rank_no,
       invoice AS invoice_no, invoicedate AS invoice_ts, stockcode AS stock_code, quantity, price AS unit_price,
       country, count(*) OVER () AS live_rows
FROM live_lines QUALIFY rank_no <= 20
"""

FILTER_OPTIONS = f"""{LINES}
SELECT country, (row_number() OVER (ORDER BY country))::INT AS rank_no,
       (SELECT min(sale_date) FROM daily) AS first_day, (SELECT max(sale_date) FROM daily) AS last_day
FROM (SELECT DISTINCT country FROM lines WHERE country IS NOT NULL)
"""

FILTERED_LINES = f"""{LINES}
SELECT {CLEAN_COLUMNS} FROM lines WHERE sale_date BETWEEN '2011-09-01' AND '2011-11-30' AND country = 'Norvessa'
"""

DASHBOARD_SNAPSHOT = f"""{LINES}, recent AS (
    SELECT * FROM daily WHERE sale_date >= (SELECT max(sale_date) - 90 FROM daily)
)
SELECT 'kpi_summary' AS panel, 'total_revenue' AS label, coalesce(sum(revenue), 0)::DOUBLE AS amount FROM daily
UNION ALL SELECT 'kpi_summary', 'avg_daily_revenue', coalesce(avg(revenue), 0) FROM recent
UNION ALL (SELECT 'peak_day', sale_date::VARCHAR, revenue FROM recent ORDER BY revenue DESC, sale_date LIMIT 1)
UNION ALL SELECT 'historical_trend', sale_date::VARCHAR, moving_avg FROM ({HISTORICAL_TREND})
UNION ALL SELECT 'live_trend', sale_date::VARCHAR, moving_avg FROM ({LIVE_TREND})
UNION ALL (SELECT 'top_countries', country, sum(line_total) AS revenue FROM lines WHERE country IS NOT NULL
           GROUP BY country ORDER BY revenue DESC, country LIMIT 5)
UNION ALL SELECT 'segment_counts', segment, customers FROM ({SEGMENT_COUNTS})
UNION ALL SELECT 'top_customers', customer_id, monetary FROM ({TOP_CUSTOMERS})
UNION ALL SELECT 'live_feed', 'live_rows', count(*) FROM live_lines
"""

DASHBOARD_PAGE = f"""
SELECT 'kpi_summary' AS panel, * FROM ({KPI_SUMMARY})
UNION ALL BY NAME SELECT 'top_countries' AS panel, * FROM ({TOP_COUNTRIES})
UNION ALL BY NAME SELECT 'filter_options' AS panel, * FROM ({FILTER_OPTIONS})
UNION ALL BY NAME SELECT 'historical_trend' AS panel, * FROM ({HISTORICAL_TREND})
UNION ALL BY NAME SELECT 'live_trend' AS panel, * FROM ({LIVE_TREND})
UNION ALL BY NAME SELECT 'segment_counts' AS panel, * FROM ({SEGMENT_COUNTS})
UNION ALL BY NAME SELECT 'top_customers' AS panel, * FROM ({TOP_CUSTOMERS})
UNION ALL BY NAME SELECT 'live_feed' AS panel, *, printf('%,d', live_rows) AS live_label FROM ({LIVE_FEED})
"""
