-- uses: buys_with_later_sells
SELECT * EXCLUDE (pnl) FROM buys_with_later_sells WHERE desk = 'Equity Desk'
