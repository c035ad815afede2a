"""DuckDB reference SQL for the product queries, written for clarity rather than performance."""

from tillbook.plans.inputs_sql import LINES

PRODUCT_CATALOG = f"""{LINES}, named AS (
    SELECT *, count(description) OVER (PARTITION BY stock_code, description) AS uses FROM lines
)
SELECT stock_code, first(description ORDER BY uses DESC, description) AS description,
       count(DISTINCT description) AS name_count, min(invoice_ts) AS first_sale, max(invoice_ts) AS last_sale,
       first(unit_price ORDER BY invoice_ts DESC, unit_price DESC) AS latest_price, sum(quantity) AS units,
       sum(line_total) AS revenue
FROM named WHERE stock_code IS NOT NULL GROUP BY stock_code
"""

TOP_PRODUCTS_BY_COUNTRY = f"""{LINES}, sold AS (
    SELECT country, sale_month, stock_code, sum(line_total) AS revenue
    FROM lines WHERE country IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL
)
SELECT country, sale_month,
       (row_number() OVER (PARTITION BY country, sale_month ORDER BY revenue DESC, stock_code))::INT AS rank_no,
       stock_code, revenue, revenue::DOUBLE / sum(revenue) OVER (PARTITION BY country, sale_month) AS revenue_share
FROM sold QUALIFY rank_no <= 5
"""

PRODUCT_ABC_CLASSES = f"""{LINES}, ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(revenue) OVER best_first AS running,
           sum(revenue) OVER () AS total
    FROM (SELECT stock_code, sum(line_total) AS revenue FROM lines WHERE stock_code IS NOT NULL GROUP BY ALL)
    WINDOW best_first AS (ORDER BY revenue DESC, stock_code)
)
SELECT stock_code, revenue, rank_no, running::DOUBLE / total AS running_share,
       CASE WHEN (running - revenue) * 100 < total * 80 THEN 'A'
            WHEN (running - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

PRICE_ELASTICITY = f"""{LINES}, fitted AS (
    SELECT stock_code, count(*) AS line_count, regr_slope(ln(quantity), ln(unit_price)) AS slope,
           regr_intercept(ln(quantity), ln(unit_price)) AS height
    FROM history WHERE stock_code IS NOT NULL GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT unit_price) >= 2
)
SELECT stock_code, line_count, if(abs(slope) < 1e-9, 0, slope) AS elasticity,
       if(abs(height) < 1e-9, 0, height) AS intercept
FROM fitted
"""

BASKETS = f"""{LINES}, items AS (
    SELECT DISTINCT invoice_no, stock_code FROM history WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
), basket_count AS (
    SELECT count(DISTINCT invoice_no) FROM items
), held AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS holders FROM items
), pairs AS (
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, a.holders AS with_a, b.holders AS with_b, count(*) AS baskets
    FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY ALL
)"""

PRODUCT_PAIRS = f"""{BASKETS}
SELECT code_a, code_b, baskets, baskets / with_a AS confidence_ab, baskets / with_b AS confidence_ba,
       baskets * (FROM basket_count) / (with_a * with_b) AS lift
FROM pairs WHERE code_a < code_b AND baskets >= 5
"""

FREQUENT_PRODUCT_SETS = f"""{BASKETS}, occurrences AS (
    SELECT invoice_no, [stock_code] AS stock_codes FROM items
    UNION ALL
    SELECT invoice_no, list_append(stock_codes, stock_code) AS grown
    FROM occurrences JOIN items USING (invoice_no) WHERE stock_code > stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(10, ceil((FROM basket_count) / 200))
)
SELECT stock_codes, len(stock_codes)::INT AS set_size, count(*) AS baskets, count(*) / (FROM basket_count) AS support
FROM occurrences WHERE len(stock_codes) >= 2 GROUP BY stock_codes
"""

PRODUCT_GROUPS = f"""{BASKETS}, reached AS (
    SELECT DISTINCT stock_code, stock_code AS other FROM items
    UNION
    SELECT stock_code, code_b FROM reached JOIN pairs ON code_a = other
    WHERE baskets >= 3 AND 10 * baskets >= with_a + with_b - baskets
)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY ALL
"""

PRODUCT_RETURN_RATES = f"""{LINES}
SELECT stock_code, sum(greatest(quantity, 0)) AS units_sold, sum(greatest(-quantity, 0)) AS units_returned,
       sum(greatest(line_total, 0)) AS gross_revenue, sum(greatest(-line_total, 0)) AS refunds,
       refunds::DOUBLE / nullif(gross_revenue, 0) AS refund_rate
FROM parsed WHERE stock_code IS NOT NULL AND sale_date IS NOT NULL AND unit_price > 0 AND quantity <> 0
GROUP BY stock_code
"""
