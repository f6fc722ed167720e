-- uses: trade_vs_market, matched_pnl
SELECT leg.*, pnl, pnl_usd, buy_trade_id, sell_trade_id, buy_date, sell_date, buy_price, sell_price, sell_notes
FROM trade_vs_market leg
JOIN (SELECT *, unnest(list_distinct([buy_trade_id, sell_trade_id])) AS trade_id FROM matched_pnl)
    USING (desk, trade_id)
