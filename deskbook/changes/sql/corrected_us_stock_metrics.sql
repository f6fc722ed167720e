-- uses: upsert_stock_bars
SELECT run_date, ticker, open_price AS open, high_price AS high, low_price AS low, close_price AS close, volume
FROM upsert_stock_bars
