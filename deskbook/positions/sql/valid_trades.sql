SELECT *
FROM trading_books
WHERE COLUMNS(* EXCLUDE (notes)) IS NOT NULL AND quantity > 0 AND price > 0 AND trade_type IN ('BUY', 'SELL')
