-- uses: int_trade_pnl
SELECT desk, ticker, sell_date AS trade_date, if(contains(ticker, '/'), 'Europe', 'North America') AS region,
    count(DISTINCT buy_trade_id) AS total_trades, sum(quantity)::BIGINT AS total_quantity,
    sum(pnl_usd) AS total_pnl_usd,
    avg(quantity) AS avg_trade_size, avg(pnl_usd) AS avg_pnl_usd,
    avg(vs_open_performance_pct) AS avg_vs_open_performance_pct,
    avg(vs_close_performance_pct) AS avg_vs_close_performance_pct,
    avg(market_daily_performance_pct) AS avg_market_performance_pct,
    avg(relative_performance_pct) AS avg_relative_performance_pct,
    count(*) FILTER (price_performance = 'Best price of day') AS best_price_trades,
    count(*) FILTER (price_performance = 'Worst price of day') AS worst_price_trades,
    count(*) FILTER (price_performance = 'Middle price of day') AS middle_price_trades
FROM int_trade_pnl
WHERE buy_trade_id IS NOT NULL
GROUP BY desk, ticker, sell_date
