SELECT trade_id, (row_number() OVER in_order)::INT AS version_no, change_id, change_type, changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AND change_type != 'CANCEL' AS is_live,
    trade_date, trader_name, desk, ticker, quantity, price, trade_type, notes
FROM (SELECT DISTINCT * FROM trade_changes)
WINDOW in_order AS (PARTITION BY trade_id ORDER BY changed_at, change_id)
