-- uses: daily_desk_metrics
SELECT trade_date, desk, region, sum(total_pnl_usd) AS portfolio_value_usd,
    avg(avg_vs_open_performance_pct) AS portfolio_vs_open_performance,
    avg(avg_vs_close_performance_pct) AS portfolio_vs_close_performance,
    avg(avg_market_performance_pct) AS portfolio_market_performance,
    avg(avg_relative_performance_pct) AS portfolio_relative_performance,
    sum(best_price_trades)::BIGINT AS total_best_price_trades,
    sum(worst_price_trades)::BIGINT AS total_worst_price_trades,
    sum(middle_price_trades)::BIGINT AS total_middle_price_trades
FROM daily_desk_metrics
GROUP BY trade_date, desk, region
