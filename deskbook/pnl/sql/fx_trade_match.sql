-- uses: buys_with_later_sells
SELECT * EXCLUDE (pnl) FROM buys_with_later_sells WHERE desk = 'FX Desk' AND buy_date = sell_date
