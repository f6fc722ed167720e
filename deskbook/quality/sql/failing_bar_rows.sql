-- uses: stg_stock_metrics, stg_forex_metrics
SELECT *, concat_ws(',',
    if(ticker IS NULL OR list_count([open_price, high_price, low_price, close_price]) < 4
        OR (market = 'stock' AND volume IS NULL), 'missing_value', NULL),
    if(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0, 'bad_price', NULL),
    if(volume < 0, 'bad_volume', NULL),
    if(high_price < open_price OR high_price < low_price OR high_price < close_price, 'bad_high', NULL),
    if(low_price > open_price OR low_price > high_price OR low_price > close_price, 'bad_low', NULL)
) AS failed_checks
FROM (SELECT 'stock' AS market, * FROM stg_stock_metrics UNION ALL SELECT 'fx', *, NULL FROM stg_forex_metrics)
WHERE failed_checks != ''
