-- uses: int_trade_pnl
SELECT * FROM int_trade_pnl WHERE desk = 'Equity Desk'
