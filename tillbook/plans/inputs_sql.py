"""Shared DuckDB CTEs for parsed lines, clean lines, daily revenue and segments."""

LEDGER_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country"
CLEAN_COLUMNS = f"{LEDGER_COLUMNS}, line_total, sale_date"
SEGMENT_COLUMNS = "customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_code, segment"

# Cast numbers through VARCHAR so that rounding uses their decimal representation.
LINES = """
WITH RECURSIVE typed AS (
    SELECT origin, sheet, batch_id, arrived_at, invoice AS invoice_no, stockcode AS stock_code, description,
           TRY_CAST(quantity::VARCHAR AS DECIMAL(12, 3)) AS quantity, invoicedate AS invoice_ts,
           TRY_CAST(price::VARCHAR AS DECIMAL(14, 4)) AS unit_price, customer_id::VARCHAR AS customer_id, country
    FROM (SELECT *, 'history' AS origin FROM invoice_lines UNION ALL BY NAME SELECT *, 'live' AS origin FROM live_lines)
), parsed AS (
    SELECT *, quantity::DECIMAL(20, 3) * unit_price AS line_total, invoice_ts::DATE AS sale_date,
           date_trunc('month', invoice_ts)::DATE AS sale_month,
           coalesce(quantity > 0 AND unit_price > 0 AND invoice_ts IS NOT NULL, false) AS is_valid
    FROM typed
), lines AS (
    SELECT * FROM parsed WHERE is_valid
), history AS (
    SELECT * FROM lines WHERE origin = 'history'
), live AS (
    SELECT * FROM lines WHERE origin = 'live'
), daily AS (
    SELECT sale_date, sum(line_total) AS revenue FROM lines GROUP BY ALL
)"""

TEXT_LINES = r"""
text_parsed AS (
    SELECT line_id, invoice AS invoice_no, stockcode AS stock_code, description,
           CASE WHEN regexp_full_match(trim(quantity, ' '), number)
                THEN TRY_CAST(quantity AS DECIMAL(12, 3)) END AS quantity,
           CASE WHEN regexp_full_match(trim(invoicedate, ' '), iso) THEN TRY_CAST(trim(invoicedate, ' ') AS TIMESTAMP)
                WHEN regexp_full_match(trim(invoicedate, ' '), month_first)
                THEN try_strptime(trim(invoicedate, ' '), '%m/%d/%Y %H:%M') END AS invoice_ts,
           CASE WHEN regexp_full_match(trim(price, ' '), number)
                THEN TRY_CAST(price AS DECIMAL(14, 4)) END AS unit_price,
           CASE WHEN lower(bare_id) NOT IN ('', 'nan') THEN bare_id END AS customer_id, country,
           invoicedate AS raw_time, quantity AS raw_quantity, price AS raw_price, customer_id AS raw_id
    FROM (SELECT *, regexp_replace(trim(customer_id, ' '), '\.0$', '') AS bare_id,
                 '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number,
                 '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):\d{2}(:\d{2}(\.\d{1,6})?)?)?' AS iso,
                 '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}' AS month_first
          FROM text_lines)
)"""


def build_segment_ctes(name: str, source: str, market: str = "0") -> str:
    """Build CTEs that compute RFM segments from ``source``, partitioned by ``market``; the final CTE is ``name``."""
    return f"""
{name}_totals AS (
    SELECT {market} AS market, customer_id, max(invoice_ts) AS last_purchase, sum(line_total) AS monetary,
           count(DISTINCT (origin, batch_id, invoice_no)) FILTER (invoice_no IS NOT NULL) AS frequency
    FROM {source} WHERE customer_id IS NOT NULL GROUP BY ALL
), {name}_metrics AS (
    SELECT *, greatest(count(*) OVER (PARTITION BY market) - 1, 1) AS steps,
           1 + (epoch_us(max(last_purchase) OVER (PARTITION BY market)) - epoch_us(last_purchase)) // 86400000000
               AS recency
    FROM {name}_totals
), {name}_places AS (
    SELECT *, rank() OVER (PARTITION BY market ORDER BY recency) - 1 AS r_place,
           row_number() OVER (PARTITION BY market ORDER BY frequency, customer_id) - 1 AS f_place,
           row_number() OVER (PARTITION BY market ORDER BY monetary, customer_id) - 1 AS m_place
    FROM {name}_metrics
), {name}_scores AS (
    SELECT *, 6 - greatest(1, ceil(5 * r_place / steps))::INT AS r_score,
           greatest(1, ceil(5 * f_place / steps))::INT AS f_score,
           greatest(1, ceil(5 * m_place / steps))::INT AS m_score
    FROM {name}_places
), {name} AS (
    SELECT *, concat(r_score, f_score, m_score) AS rfm_code,
           CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
                WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal'
                WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
                WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At Risk'
                WHEN m_score >= 4 AND f_score <= 2 THEN 'Big Spenders'
                ELSE 'Others' END AS segment
    FROM {name}_scores
)"""


SEGMENTS = f"{LINES}, {build_segment_ctes('segments', 'history')}"
