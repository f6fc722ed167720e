-- uses: valid_trades, daily_closes
WITH closes AS (
    SELECT ticker, trade_date AS close_date, day_close FROM daily_closes WHERE desk = 'Equity Desk'
), held AS (
    SELECT *
    FROM valid_trades JOIN (SELECT DISTINCT close_date AS market_day FROM closes) ON trade_date <= market_day
    WHERE desk = 'Equity Desk'
), worths AS (
    SELECT trader_name, market_day,
        coalesce(sum(if(trade_type = 'BUY', quantity, -quantity) * (day_close - price)), 0) AS worth
    FROM held ASOF LEFT JOIN closes ON held.ticker = closes.ticker AND market_day >= close_date
    GROUP BY ALL
), days AS (
    SELECT trader_name, worth - lag(worth, 1, 0) OVER (PARTITION BY trader_name ORDER BY market_day) AS pnl FROM worths
)
SELECT trader_name, count(*) AS market_days, sum(pnl) AS pnl_usd, stddev_samp(pnl) AS volatility_usd,
    if(min(pnl) < max(pnl), avg(pnl) / volatility_usd, NULL) AS sharpe_ratio
FROM days
GROUP BY trader_name
