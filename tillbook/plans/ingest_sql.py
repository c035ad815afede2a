"""DuckDB reference SQL for the ingestion and data quality queries."""

from tillbook.plans.inputs_sql import CLEAN_COLUMNS, LEDGER_COLUMNS, LINES, TEXT_LINES

CLEAN_TRANSACTIONS = f"{LINES} SELECT {CLEAN_COLUMNS} FROM lines"

CONSOLIDATE_LEDGERS = f"""{LINES}, {TEXT_LINES}
SELECT {CLEAN_COLUMNS} FROM lines
UNION ALL SELECT {LEDGER_COLUMNS}, quantity::DECIMAL(20, 3) * unit_price, invoice_ts::DATE
FROM text_parsed WHERE quantity > 0 AND unit_price > 0 AND invoice_ts IS NOT NULL
"""

UNION_RAW_BATCHES = (
    "SELECT * FROM invoice_lines UNION ALL BY NAME SELECT * FROM live_lines"
)

PARSE_TEXT_LINES = (
    f"WITH {TEXT_LINES} SELECT line_id, {LEDGER_COLUMNS} FROM text_parsed"
)

QUARANTINE_TEXT_LINES = f"""WITH {TEXT_LINES}
SELECT line_id,
       CASE WHEN invoice_ts IS NULL THEN 'bad_time'
            WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN unit_price IS NULL THEN 'bad_price'
            WHEN quantity <= 0 THEN 'quantity_not_positive'
            WHEN unit_price <= 0 THEN 'price_not_positive' END AS reason,
       raw_time, raw_quantity, raw_price
FROM text_parsed WHERE reason IS NOT NULL
"""

INGEST_AUDIT = f"""{LINES}
SELECT origins.origin, count(is_valid) AS raw_rows, max(invoice_ts) AS latest_ts,
       count(is_valid) FILTER (year(invoice_ts) >= 2020) AS recent_rows,
       count(is_valid) FILTER (invoice_ts IS NULL OR line_total IS NULL) AS incomplete_rows,
       count(line_total) FILTER (invoice_ts IS NOT NULL AND NOT is_valid) AS not_positive_rows,
       count(is_valid) FILTER (is_valid) AS valid_rows
FROM (VALUES ('history'), ('live'), ('all')) origins(origin)
LEFT JOIN parsed ON origins.origin IN (parsed.origin, 'all')
GROUP BY ALL
"""

INVOICE_TOTALS = f"""{LINES}
SELECT invoice_no, min(invoice_ts) AS invoice_ts, count(*) AS line_count, count(DISTINCT stock_code) AS products,
       sum(line_total) AS revenue, CASE WHEN count(DISTINCT customer_id) = 1 THEN min(customer_id) END AS customer_id,
       count(DISTINCT customer_id) > 1 OR count(DISTINCT sale_date) > 1 AS reused
FROM history WHERE invoice_no IS NOT NULL GROUP BY invoice_no
"""

DUPLICATE_LINES = f"""{LINES}, on_sheets AS (
    SELECT {CLEAN_COLUMNS}, sheet, count(*) AS copies FROM history GROUP BY ALL
), copied AS (
    SELECT {CLEAN_COLUMNS}, sum(copies)::INT AS total, max(copies)::INT AS most FROM on_sheets GROUP BY ALL
)
SELECT sale_date, sum(total - most)::BIGINT AS overlap_lines, sum(most - 1)::BIGINT AS repeat_lines,
       sum(line_total * (total - 1)) AS excess_revenue, sum(line_total) AS distinct_revenue
FROM copied GROUP BY ALL HAVING max(total) > 1
"""

LINE_OUTLIERS = f"""{LINES}, medians AS (
    SELECT stock_code, quantile_cont(quantity::DECIMAL(20, 5), 0.5) AS median_quantity,
           quantile_cont(unit_price::DECIMAL(20, 5), 0.5) AS median_price
    FROM history GROUP BY ALL
)
SELECT invoice_no, stock_code, invoice_ts, quantity, unit_price, median_quantity, median_price
FROM history JOIN medians USING (stock_code)
WHERE quantity > 10 * median_quantity OR unit_price > 10 * median_price OR 10 * unit_price < median_price
"""
