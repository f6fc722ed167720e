-- uses: fct_pnl_by_desk
WITH falls AS (
    SELECT desk, ticker, trade_date, cumulative_pnl_usd AS running,
        greatest(0, max(running) OVER (PARTITION BY desk, ticker ORDER BY trade_date)) AS peak, peak - running AS fall
    FROM fct_pnl_by_desk
    WHERE cumulative_pnl_usd IS NOT NULL
), troughs AS (
    SELECT DISTINCT ON (desk, ticker) desk, ticker, trade_date AS trough_date, peak AS peak_usd
    FROM falls
    WHERE fall > 0
    ORDER BY fall DESC, trade_date
)
SELECT desk, ticker, max(fall) AS max_drawdown_usd, trough_date, peak_usd,
    min(trade_date) FILTER (trade_date > trough_date AND running >= peak_usd) AS recovery_date,
    arg_max(running, trade_date) AS final_pnl_usd
FROM falls LEFT JOIN troughs USING (desk, ticker)
GROUP BY desk, ticker, trough_date, peak_usd
