-- uses: buys_with_later_sells
SELECT *, pnl::DECIMAL(38, 8) AS pnl_usd FROM buys_with_later_sells WHERE desk = 'Equity Desk'
