-- uses: stg_stock_metrics
SELECT *, (bought + sold) / market_volume AS participation
FROM (
    SELECT ticker, trade_date,
        sum(if(trade_type = 'BUY', quantity, 0))::BIGINT AS bought,
        sum(if(trade_type = 'SELL', quantity, 0))::BIGINT AS sold,
        sum(if(trade_type = 'BUY', price * quantity, NULL))::DOUBLE / bought AS avg_buy_price,
        sum(if(trade_type = 'SELL', price * quantity, NULL))::DOUBLE / sold AS avg_sell_price
    FROM trading_books
    WHERE desk = 'Equity Desk' AND ticker IS NOT NULL AND trade_date >= DATE '2024-01-01'
        AND quantity > 0 AND price > 0 AND trade_type IN ('BUY', 'SELL')
    GROUP BY ticker, trade_date
)
LEFT JOIN (
    SELECT ticker, run_date AS trade_date, max(volume) AS market_volume
    FROM stg_stock_metrics WHERE volume > 0 GROUP BY ALL
) USING (ticker, trade_date)
