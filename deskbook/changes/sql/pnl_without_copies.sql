-- uses: daily_desk_metrics
WITH old_figures AS (FROM daily_desk_metrics), new_figures AS (
    WITH trading_books AS (SELECT DISTINCT * FROM main.trading_books),
        us_stock_metrics AS (SELECT DISTINCT * FROM main.us_stock_metrics),
        forex_metrics AS (SELECT DISTINCT * FROM main.forex_metrics)
    SELECT * FROM ({daily_desk_metrics})
)
SELECT * FROM ({differing_figures})
