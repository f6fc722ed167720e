-- uses: stg_stock_metrics
WITH present AS (
    SELECT DISTINCT ticker, run_date FROM stg_stock_metrics WHERE ticker IS NOT NULL
), last_seen AS (
    SELECT ticker, market_day, max(run_date) AS last_bar
    FROM present JOIN (SELECT DISTINCT run_date AS market_day FROM present) ON run_date <= market_day
    GROUP BY ALL
)
SELECT ticker, min(market_day) AS first_missing, max(market_day) AS last_missing, count(*) AS missing_days,
    last_missing = (SELECT max(run_date) FROM present) AS still_open
FROM last_seen
WHERE last_bar < market_day
GROUP BY ticker, last_bar
