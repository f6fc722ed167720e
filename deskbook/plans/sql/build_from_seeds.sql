-- uses: seed_trades_load
WITH trading_books AS (SELECT * EXCLUDE (file_name, line_no) FROM seed_trades_load)
SELECT * FROM ({fct_pnl_vs_target})
