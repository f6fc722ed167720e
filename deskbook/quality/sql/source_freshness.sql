SELECT table_name, as_of, latest_date, date_diff('hour', latest_date::TIMESTAMP, as_of) AS age_hours,
    CASE WHEN age_hours <= warn_after THEN 'pass' WHEN age_hours <= error_after THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT *, unnest(['2024-06-28 05:00', '2024-06-29 12:00', '2024-07-01 00:00']::TIMESTAMP[]) AS as_of
    FROM (
        SELECT 'us_stock_metrics', max(run_date), 24, 48 FROM us_stock_metrics
        UNION ALL SELECT 'forex_metrics', max(run_date), 24, 48 FROM forex_metrics
        UNION ALL SELECT 'trading_books', max(trade_date), 2, 6 FROM trading_books
    ) AS latest (table_name, latest_date, warn_after, error_after)
)
