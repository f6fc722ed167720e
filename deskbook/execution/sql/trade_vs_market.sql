-- uses: rated_trades
SELECT * EXCLUDE (has_bar) FROM rated_trades WHERE has_bar
