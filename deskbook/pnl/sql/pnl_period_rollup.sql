-- uses: daily_desk_metrics
SELECT CASE WHEN desk IS NULL THEN 'firm' WHEN region IS NULL THEN 'desk' WHEN month_start IS NULL THEN 'region'
        ELSE 'month' END AS grain,
    desk, region, month_start, count(DISTINCT ticker) AS tickers, count(DISTINCT trade_date) AS trading_days,
    sum(total_pnl_usd) AS pnl_usd,
    sum(best_price_trades) / nullif(sum(best_price_trades + worst_price_trades + middle_price_trades), 0)
        AS best_price_share
FROM (SELECT *, date_trunc('month', trade_date)::DATE AS month_start FROM daily_desk_metrics)
GROUP BY ROLLUP (desk, region, month_start)
HAVING count(*) > 0
