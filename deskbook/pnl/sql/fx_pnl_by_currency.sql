-- uses: fx_matched_pnl, fx_usd_cross_rates
SELECT earned.*, if(earned.currency = 'USD', 1, rate.usd_per_unit) AS usd_per_unit,
    pnl::DOUBLE * if(earned.currency = 'USD', 1, rate.usd_per_unit) AS converted_usd
FROM (
    SELECT sell_date, ticker[5:7] AS currency, count(*) AS pairs, sum(pnl) AS pnl, sum(pnl_usd) AS reported_usd
    FROM fx_matched_pnl
    WHERE pnl IS NOT NULL AND regexp_full_match(ticker, '[A-Z]{3}/[A-Z]{3}')
    GROUP BY ALL
) earned
LEFT JOIN fx_usd_cross_rates rate ON run_date = sell_date AND rate.currency = earned.currency
