-- uses: merge_trade_changes
SELECT * EXCLUDE (last_change_id) FROM merge_trade_changes
