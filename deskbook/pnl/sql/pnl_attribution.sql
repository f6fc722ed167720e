-- uses: equity_matched_pnl, daily_closes
SELECT trader_name, date_trunc('month', sell_date)::DATE AS month_start, count(*) AS pairs,
    sum((sold.day_close - bought.day_close) * quantity) AS market_usd,
    sum((bought.day_close - buy_price) * quantity) AS buy_execution_usd,
    sum((sell_price - sold.day_close) * quantity) AS sell_execution_usd,
    sum(pnl) AS pnl_usd
FROM equity_matched_pnl pair
JOIN daily_closes bought ON (bought.desk, bought.ticker, bought.trade_date) = (pair.desk, pair.ticker, buy_date)
JOIN daily_closes sold ON (sold.desk, sold.ticker, sold.trade_date) = (pair.desk, pair.ticker, sell_date)
WHERE pnl IS NOT NULL
GROUP BY ALL
