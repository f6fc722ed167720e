-- uses: daily_desk_metrics
SELECT trade_date, sum(total_pnl_usd) AS total_portfolio_value_usd FROM daily_desk_metrics GROUP BY ALL
