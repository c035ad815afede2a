"""DuckDB reference SQL for the individual pipeline steps."""

from tillbook.plans.dashboard_sql import LIVE_FEED
from tillbook.plans.inputs_sql import (
    CLEAN_COLUMNS,
    LEDGER_COLUMNS,
    LINES,
    SEGMENTS,
    TEXT_LINES,
)

PARQUET_SCAN = "SELECT * FROM invoice_lines"

OPTIONAL_SCAN = "SELECT * FROM live_lines"

WRITE_SNAPSHOT = f"{LINES} SELECT country, sale_date, sum(line_total) AS revenue FROM lines GROUP BY ALL"

APPEND_LIVE = "SELECT * FROM live_lines"

PROJECT_COLUMNS = "SELECT * EXCLUDE (batch_id, arrived_at) FROM live_lines"

STANDARDIZE_NAMES = """
SELECT invoice AS invoice_no, stockcode AS stock_code, description, quantity, invoicedate AS invoice_ts,
       price AS unit_price, customer_id, country, sheet
FROM invoice_lines
"""

UNION_BATCHES = f"""{LINES}, {TEXT_LINES}
SELECT sheet, {LEDGER_COLUMNS}, batch_id FROM parsed UNION ALL BY NAME SELECT {LEDGER_COLUMNS}, line_id FROM text_parsed
"""

WITH_LIVE = f"{LINES} SELECT {LEDGER_COLUMNS} FROM parsed"

DROP_INCOMPLETE = f"""{WITH_LIVE}
WHERE origin = 'history' AND invoice_ts IS NOT NULL AND line_total IS NOT NULL AND customer_id IS NOT NULL
"""

POSITIVE_LINES = (
    f"{WITH_LIVE} WHERE origin = 'history' AND quantity > 0 AND unit_price > 0"
)

DATE_RANGE_FILTER = (
    f"{LINES} SELECT {CLEAN_COLUMNS} FROM lines WHERE year(sale_date) = 2011"
)

COUNTRY_FILTER = f"{LINES} SELECT {CLEAN_COLUMNS} FROM lines WHERE country = 'Norvessa'"

TRAILING_DAYS = f"{LINES} SELECT * FROM daily WHERE sale_date >= (SELECT max(sale_date) - 90 FROM daily)"

BEFORE_CUTOFF = f"{LINES} SELECT * FROM daily WHERE year(sale_date) < 2012"

PARSE_TIMESTAMP = f"WITH {TEXT_LINES} SELECT line_id, raw_time AS invoicedate, invoice_ts FROM text_parsed"

PARSE_NUMBER = f"""WITH {TEXT_LINES}
SELECT line_id, raw_quantity AS quantity, raw_price AS price, quantity AS units, unit_price FROM text_parsed
"""

NORMALIZE_ID = f"WITH {TEXT_LINES} SELECT line_id, raw_id AS customer_id, customer_id AS plain_id FROM text_parsed"

LINE_TOTAL = f"{LINES} SELECT invoice_no, stock_code, line_total FROM parsed WHERE origin = 'history'"

DAY_BUCKET = "SELECT invoicedate::DATE AS sale_date, count(*) AS raw_rows FROM invoice_lines GROUP BY ALL"

YEAR_OF = f"""WITH {TEXT_LINES}
SELECT year(invoice_ts)::INT AS sale_year, count(*) AS raw_rows FROM text_parsed GROUP BY ALL
"""

SHIFT_TIME = "SELECT batch_id, invoice, invoicedate, invoicedate + INTERVAL 6 DAY AS due_at FROM live_lines"

ELAPSED_DAYS = """
SELECT (epoch_us(arrived_at) - epoch_us(invoicedate)) // 86400000000 AS days_waited, count(*) AS raw_rows
FROM live_lines WHERE invoicedate <= arrived_at GROUP BY ALL
"""

TOTAL_REVENUE = f"{LINES} SELECT coalesce(sum(revenue), 0) AS total_revenue FROM daily"

AVG_DAILY_REVENUE = (
    f"{LINES} SELECT coalesce(avg(revenue), 0) AS avg_daily_revenue FROM daily"
)

PEAK_DAY = f"""{LINES}
SELECT first(sale_date ORDER BY revenue DESC, sale_date) AS peak_day, max(revenue) AS peak_revenue FROM daily
"""

DATE_BOUNDS = (
    f"{LINES} SELECT min(sale_date) AS first_day, max(sale_date) AS last_day FROM daily"
)

KPI_LABELS = f"""{LINES}
SELECT printf('$%,d', round_even(coalesce(sum(revenue), 0), 0)::BIGINT) AS total_label,
       coalesce(printf('$%,d', round_even(avg(revenue), 0)::BIGINT), 'N/A') AS avg_label,
       coalesce(first(sale_date ORDER BY revenue DESC, sale_date)::VARCHAR, 'N/A') AS peak_label
FROM daily
"""

COUNTRY_REVENUE = f"{LINES} SELECT country, sum(line_total) AS revenue FROM lines WHERE country NOT NULL GROUP BY ALL"

COUNTRY_LIST = f"{LINES} SELECT DISTINCT country FROM lines WHERE country IS NOT NULL"

ROLLING_MEAN_FULL = f"""{LINES}
SELECT *, CASE WHEN count(*) OVER week = 7 THEN avg(revenue) OVER week END AS moving_avg
FROM daily WINDOW week AS (ORDER BY sale_date ROWS 6 PRECEDING)
"""

ROLLING_MEAN_PARTIAL = f"""{LINES}
SELECT *, avg(revenue) OVER (ORDER BY sale_date ROWS 6 PRECEDING) AS moving_avg FROM daily
"""

LIVE_COUNT = "SELECT count(*) AS live_rows FROM live_lines"

LATEST_TRANSACTIONS = f"SELECT * EXCLUDE (live_rows) FROM ({LIVE_FEED})"

ANALYSIS_INSTANT = f"{SEGMENTS} SELECT max(last_purchase) + INTERVAL 1 DAY AS analysis_instant FROM segments"

CUSTOMER_RECENCY = f"{SEGMENTS} SELECT customer_id, recency FROM segments"

CUSTOMER_FREQUENCY = f"{SEGMENTS} SELECT customer_id, frequency FROM segments"

CUSTOMER_MONETARY = f"{SEGMENTS} SELECT customer_id, monetary FROM segments"

SORT_ROWS = f"{SEGMENTS} SELECT customer_id, last_purchase, frequency, monetary FROM segments ORDER BY monetary DESC"

ORDINAL_RANK = f"{SEGMENTS} SELECT customer_id, frequency, f_place + 1 AS frequency_rank FROM segments"

VALUE_QUANTILE_SCORE = (
    f"{SEGMENTS} SELECT customer_id, recency, r_score AS score FROM segments"
)

RANK_QUANTILE_SCORE = (
    f"{SEGMENTS} SELECT customer_id, frequency, f_score AS score FROM segments"
)

RFM_CODE = (
    f"{SEGMENTS} SELECT rfm_code, count(*) AS customers FROM segments GROUP BY ALL"
)

ASSIGN_SEGMENT = f"""{SEGMENTS}
SELECT r_score, f_score, m_score, count(*) AS customers, segment FROM segments GROUP BY ALL
"""
