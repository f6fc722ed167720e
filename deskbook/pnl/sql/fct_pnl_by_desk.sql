-- uses: daily_desk_metrics
SELECT *, sum(total_pnl_usd) OVER (PARTITION BY desk, ticker ORDER BY trade_date) AS cumulative_pnl_usd
FROM daily_desk_metrics
