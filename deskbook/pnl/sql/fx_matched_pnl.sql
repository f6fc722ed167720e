-- uses: fx_overnight_matched_pnl
SELECT * FROM fx_overnight_matched_pnl WHERE buy_date = sell_date
