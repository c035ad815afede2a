"""DuckDB reference SQL for the customer and segmentation queries."""

from tillbook.plans.inputs_sql import (
    LINES,
    SEGMENT_COLUMNS,
    SEGMENTS,
    build_segment_ctes,
)

RFM_SEGMENTS = f"{SEGMENTS} SELECT {SEGMENT_COLUMNS} FROM segments"

RFM_BY_COUNTRY = f"""{LINES}, {build_segment_ctes("by_country", "history", market="country")}
SELECT market AS country, {SEGMENT_COLUMNS} FROM by_country WHERE market IS NOT NULL
"""

RFM_WITH_LIVE_LINES = f"""{SEGMENTS}, {build_segment_ctes("everyone", "lines")}
SELECT customer_id, recency, frequency, monetary, rfm_code, segment, history_segment,
       segment IS DISTINCT FROM history_segment AS moved
FROM everyone LEFT JOIN (SELECT customer_id, segment AS history_segment FROM segments) USING (customer_id)
"""

RFM_QUINTILE_EDGES = f"""{SEGMENTS}, metrics AS (
    SELECT 'recency' AS metric, recency::DOUBLE AS amount FROM segments
    UNION ALL SELECT 'frequency', frequency FROM segments
    UNION ALL SELECT 'monetary', monetary FROM segments
)
SELECT metric, unnest(range(6))::INT AS edge_no, unnest(quantile_cont(amount, [0, 0.2, 0.4, 0.6, 0.8, 1])) AS edge_value
FROM metrics GROUP BY metric
"""

CUSTOMER_RANKS = f"""{SEGMENTS}
SELECT customer_id, frequency, monetary, f_place + 1 AS frequency_rank, m_place + 1 AS monetary_rank,
       (sum(monetary) OVER (ORDER BY m_place DESC))::DOUBLE / sum(monetary) OVER () AS top_share
FROM segments
"""

MONTHLY_SEGMENTS = f"""{LINES}, known AS (
    SELECT * FROM history
    JOIN (SELECT DISTINCT sale_month AS score_month FROM history WHERE customer_id IS NOT NULL)
         ON sale_month <= score_month
), {build_segment_ctes("monthly", "known", market="score_month")}, moves AS (
    SELECT market AS score_month, customer_id, segment,
           lag(segment, 1, 'Unscored') OVER (PARTITION BY customer_id ORDER BY market) AS from_segment
    FROM monthly
)"""

SEGMENT_HISTORY = f"""{MONTHLY_SEGMENTS}
SELECT customer_id, score_month AS valid_from,
       lead(score_month) OVER (PARTITION BY customer_id ORDER BY score_month) AS valid_to, segment
FROM moves WHERE segment <> from_segment
"""

SEGMENT_TRANSITIONS = f"""{MONTHLY_SEGMENTS}
SELECT score_month, from_segment, segment AS to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY score_month, from_segment) AS from_share
FROM moves GROUP BY score_month, from_segment, segment
"""

SEGMENT_PROFILE = f"""{SEGMENTS}
SELECT segment, count(*) AS customers, sum(monetary) AS revenue, count(*) / sum(count(*)) OVER () AS customer_share,
       sum(monetary)::DOUBLE / sum(sum(monetary)) OVER () AS revenue_share, median(recency) AS median_recency,
       median(frequency) AS median_frequency, median(monetary::DOUBLE) AS median_monetary
FROM segments GROUP BY segment
"""

SEGMENTED_LINES = f"""{SEGMENTS}, booked AS (
    SELECT lines.*, CASE WHEN customer_id IS NULL THEN 'Guest' ELSE coalesce(segment, 'Unscored') END AS segment
    FROM lines LEFT JOIN segments USING (customer_id)
)"""

SEGMENT_MONTHLY_REVENUE = f"""{SEGMENTED_LINES}
SELECT sale_month, segment, sum(line_total) AS revenue, count(DISTINCT customer_id) AS customers,
       sum(line_total)::DOUBLE / sum(sum(line_total)) OVER (PARTITION BY sale_month) AS revenue_share
FROM booked GROUP BY sale_month, segment
"""

SEGMENT_TOP_PRODUCTS = f"""{SEGMENTS}, spend AS (
    SELECT segment, stock_code, sum(line_total) AS revenue, count(DISTINCT customer_id) AS buyers
    FROM history JOIN segments USING (customer_id) WHERE stock_code IS NOT NULL GROUP BY ALL
)
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, stock_code))::INT AS rank_no,
       stock_code, revenue, buyers,
       (revenue::DOUBLE / sum(revenue) OVER (PARTITION BY segment))
           / ((sum(revenue) OVER (PARTITION BY stock_code))::DOUBLE / sum(revenue) OVER ()) AS lift
FROM spend QUALIFY rank_no <= 10
"""

WIN_BACK_LIST = f"""{SEGMENTS}, spend AS (
    SELECT customer_id, stock_code, sum(line_total) AS revenue FROM history WHERE stock_code IS NOT NULL GROUP BY ALL
), favourites AS (
    SELECT customer_id, first(stock_code ORDER BY revenue DESC, stock_code) AS favourite_code FROM spend GROUP BY ALL
)
SELECT customer_id, recency, monetary, favourite_code
FROM segments ANTI JOIN live USING (customer_id) LEFT JOIN favourites USING (customer_id)
WHERE segment = 'At Risk'
"""

COHORT_RETENTION = f"""{LINES}, members AS (
    SELECT customer_id, min(sale_month) AS cohort_month, count(*) OVER (PARTITION BY min(sale_month)) AS cohort_size
    FROM history WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INT AS month_no,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(line_total) AS revenue
FROM history JOIN members USING (customer_id) GROUP BY cohort_month, month_no, cohort_size
"""

PURCHASE_INTERVALS = f"""{LINES}, gaps AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap,
           max(sale_date) OVER () - sale_date AS days_ago
    FROM (SELECT DISTINCT customer_id, sale_date FROM history WHERE customer_id IS NOT NULL)
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
       max(gap)::INT AS max_gap, min(days_ago)::INT AS silent_days, min(days_ago) > max(gap) AS overdue
FROM gaps GROUP BY ALL HAVING count(*) >= 2
"""

CUSTOMER_GROWTH = f"""{LINES}, spent AS (
    SELECT customer_id, sale_month, sum(line_total) AS amount,
           sale_month = min(sale_month) OVER (PARTITION BY customer_id) AS is_first
    FROM history WHERE customer_id IS NOT NULL GROUP BY customer_id, sale_month
), earlier AS (
    SELECT customer_id, (sale_month + INTERVAL 1 MONTH)::DATE AS sale_month, amount AS earlier_amount FROM spent
)
SELECT sale_month,
       CASE WHEN amount IS NULL THEN 'lapsed' WHEN is_first THEN 'new'
            WHEN earlier_amount IS NULL THEN 'reactivated' ELSE 'retained' END AS status,
       count(*) AS customers, coalesce(sum(amount), 0) AS revenue, coalesce(sum(earlier_amount), 0) AS previous_revenue
FROM spent FULL JOIN earlier USING (customer_id, sale_month)
WHERE sale_month <= (SELECT max(sale_month) FROM spent) GROUP BY ALL
"""
