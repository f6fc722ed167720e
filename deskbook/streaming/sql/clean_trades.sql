-- uses: valid_trades
SELECT DISTINCT * FROM valid_trades
