SELECT *, NULL::BIGINT AS last_change_id FROM trading_books ANTI JOIN trade_changes USING (trade_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, changed_at, received_at) RENAME (change_id AS last_change_id)
FROM (SELECT DISTINCT ON (trade_id) * FROM trade_changes ORDER BY changed_at DESC, change_id DESC)
WHERE change_type != 'CANCEL'
