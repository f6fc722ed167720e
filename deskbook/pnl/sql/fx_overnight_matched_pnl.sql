-- uses: buys_with_later_sells, stg_forex_metrics
SELECT pair.* EXCLUDE (pnl), close_rate, pnl, (pnl * close_rate)::DECIMAL(38, 8) AS pnl_usd
FROM buys_with_later_sells pair JOIN stg_forex_metrics ON ticker = currency_pair_name AND sell_date = run_date
WHERE desk = 'FX Desk'
