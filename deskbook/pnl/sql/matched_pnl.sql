-- uses: equity_matched_pnl, fx_matched_pnl
SELECT * FROM equity_matched_pnl UNION ALL SELECT * EXCLUDE (close_rate) FROM fx_matched_pnl
