WITH RECURSIVE crosses AS (
    SELECT list(DISTINCT trader_name) FILTER (trade_type = 'BUY') AS buyers,
        list(DISTINCT trader_name) FILTER (trade_type = 'SELL') AS sellers
    FROM trading_books
    WHERE trade_date IS NOT NULL AND trader_name IS NOT NULL AND ticker IS NOT NULL AND quantity > 0 AND price > 0
    GROUP BY ticker, trade_date, price, quantity
    HAVING len(buyers) = 1 AND len(sellers) = 1 AND buyers != sellers
), links AS (
    SELECT unnest(buyers || sellers) AS trader_name, unnest(sellers || buyers) AS other FROM crosses
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.trader_name, links.other FROM reachable JOIN links ON links.trader_name = reachable.other
)
SELECT *
FROM (SELECT trader_name, count(*) AS crosses FROM links GROUP BY ALL)
JOIN (SELECT trader_name, min(other) AS group_name, count(*) AS group_size FROM reachable GROUP BY ALL)
    USING (trader_name)
