-- uses: trade_vs_market
SELECT * FROM trade_vs_market WHERE desk = 'Equity Desk'
