"""DuckDB reference SQL for the revenue queries."""

from tillbook.plans.inputs_sql import LINES

DAILY_REVENUE = f"{LINES} SELECT * FROM daily"

LAST_DAYS = f"""{LINES}
SELECT *, (row_number() OVER (ORDER BY sale_date))::INT AS rank_no
FROM (SELECT * FROM daily ORDER BY sale_date DESC LIMIT 10)
"""

COUNTRY_DAILY_TREND = f"""{LINES}
SELECT *, avg(revenue) OVER week AS partial_avg,
       CASE WHEN count(*) OVER week = 7 THEN avg(revenue) OVER week END AS full_avg
FROM (SELECT country, sale_date, sum(line_total) AS revenue FROM lines WHERE country IS NOT NULL GROUP BY ALL)
WINDOW week AS (PARTITION BY country ORDER BY sale_date ROWS 6 PRECEDING)
"""

CALENDAR_REVENUE_TREND = f"""{LINES}, calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date FROM history
), filled AS (
    SELECT sale_date, coalesce(sum(line_total), 0) AS revenue
    FROM calendar LEFT JOIN history USING (sale_date) GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER week = 7 THEN avg(revenue) OVER week END AS week_avg,
       sum(revenue) OVER (PARTITION BY date_trunc('month', sale_date) ORDER BY sale_date) AS month_to_date,
       lag(revenue, 364) OVER (ORDER BY sale_date) AS year_ago_revenue
FROM filled WINDOW week AS (ORDER BY sale_date ROWS 6 PRECEDING)
"""

REVENUE_BY_COUNTRY_MONTH = f"""{LINES}, grains AS (
    SELECT 'country_month' AS grain, country, sale_month, line_total, customer_id FROM lines WHERE country IS NOT NULL
    UNION ALL SELECT 'country', country, NULL, line_total, customer_id FROM lines WHERE country IS NOT NULL
    UNION ALL SELECT 'month', NULL, sale_month, line_total, customer_id FROM lines
    UNION ALL SELECT 'total', NULL, NULL, line_total, customer_id FROM lines
)
SELECT grain, country, sale_month, sum(line_total) AS revenue, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers
FROM grains GROUP BY ALL
"""

REVENUE_ANOMALIES = f"""{LINES}, numbered AS (
    SELECT country, sale_date, sum(line_total)::DECIMAL(34, 9) AS revenue,
           row_number() OVER (PARTITION BY country ORDER BY sale_date) AS day_no
    FROM history WHERE country IS NOT NULL GROUP BY country, sale_date
), baselines AS (
    SELECT today.country, today.sale_date, today.revenue, earlier.revenue AS earlier_revenue,
           quantile_cont(earlier.revenue, 0.5) OVER (PARTITION BY today.country, today.day_no) AS median_revenue
    FROM numbered today JOIN numbered earlier
         ON earlier.country = today.country AND earlier.day_no BETWEEN today.day_no - 28 AND today.day_no - 1
    WHERE today.day_no > 28
)
SELECT country, sale_date, revenue, median_revenue, quantile_cont(abs(earlier_revenue - median_revenue), 0.5) AS mad
FROM baselines GROUP BY country, sale_date, revenue, median_revenue HAVING abs(revenue - median_revenue) > 5 * mad
"""

DAILY_NET_REVENUE = f"""{LINES}
SELECT sale_date, coalesce(sum(line_total) FILTER (quantity > 0), 0) AS gross_revenue,
       coalesce(-sum(line_total) FILTER (quantity < 0), 0) AS refunds, sum(line_total) AS net_revenue,
       count(*) FILTER (quantity < 0) AS return_lines
FROM parsed WHERE sale_date IS NOT NULL AND unit_price > 0 AND quantity <> 0 GROUP BY ALL
"""

RETURN_MATCHING = f"""{LINES}, returned AS (
    SELECT row_number() OVER () AS return_no, customer_id, stock_code, invoice_no AS return_invoice,
           invoice_ts AS return_ts, -quantity AS return_quantity
    FROM parsed WHERE origin = 'history' AND quantity < 0 AND unit_price > 0
         AND invoice_ts IS NOT NULL AND customer_id IS NOT NULL AND stock_code IS NOT NULL
)
SELECT returned.* EXCLUDE (return_no), invoice_no AS sale_invoice, invoice_ts AS sale_ts, unit_price AS sale_price
FROM returned LEFT JOIN history
     ON history.customer_id = returned.customer_id AND history.stock_code = returned.stock_code
     AND invoice_ts <= return_ts
QUALIFY row_number() OVER (PARTITION BY return_no ORDER BY invoice_ts DESC, unit_price DESC, invoice_no NULLS LAST) = 1
"""

REVENUE_BRIDGE = f"""{LINES}, sold AS (
    SELECT stock_code, sale_month, sum(quantity) AS units, sum(line_total) AS amount,
           amount::DOUBLE / units AS mean_price
    FROM history WHERE stock_code IS NOT NULL GROUP BY stock_code, sale_month
), earlier AS (
    SELECT * REPLACE ((sale_month + INTERVAL 1 MONTH)::DATE AS sale_month) FROM sold
)
SELECT sale_month, coalesce(sum(earlier.amount), 0) AS previous_revenue,
       coalesce(fsum((sold.units - earlier.units) * earlier.mean_price), 0) AS volume_effect,
       coalesce(fsum((sold.mean_price - earlier.mean_price) * sold.units), 0) AS price_effect,
       coalesce(sum(sold.amount) FILTER (earlier.units IS NULL), 0) AS added_products,
       coalesce(-sum(earlier.amount) FILTER (sold.units IS NULL), 0) AS dropped_products,
       coalesce(sum(sold.amount), 0) AS revenue
FROM sold FULL JOIN earlier USING (stock_code, sale_month)
WHERE sale_month <= (SELECT max(sale_month) FROM sold) GROUP BY ALL
"""

TRADING_HOURS = f"""{LINES}, weekdays AS (
    SELECT isodow(sale_date)::INT AS weekday, count(*)::INT AS trading_days FROM daily GROUP BY ALL
)
SELECT weekday, hour(invoice_ts)::INT AS hour, trading_days, count(*) AS line_count, sum(line_total) AS revenue,
       sum(line_total)::DOUBLE / trading_days AS mean_revenue
FROM lines JOIN weekdays ON weekday = isodow(sale_date) GROUP BY 1, 2, 3
"""

LIVE_MARKET_SHIFT = f"""{LINES}, shares AS (
    SELECT country, origin, sum(line_total)::DOUBLE / sum(sum(line_total)) OVER (PARTITION BY origin) AS share
    FROM lines WHERE country IS NOT NULL GROUP BY country, origin
)
SELECT country, sum(if(origin = 'history', share, 0)) AS history_share,
       sum(if(origin = 'live', share, 0)) AS live_share, live_share - history_share AS shift
FROM shares GROUP BY country
"""
