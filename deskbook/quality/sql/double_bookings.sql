SELECT * EXCLUDE (trade_id, notes), count(DISTINCT trade_id) AS trade_ids, min(trade_id) AS first_trade_id,
    max(trade_id) AS last_trade_id, count(DISTINCT [notes]) = 1 AS same_notes
FROM trading_books
WHERE COLUMNS(* EXCLUDE (notes)) IS NOT NULL
GROUP BY ALL
HAVING trade_ids > 1
