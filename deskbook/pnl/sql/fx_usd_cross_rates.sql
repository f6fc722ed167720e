-- uses: daily_closes
WITH RECURSIVE quotes AS (
    SELECT trade_date AS run_date, ticker[1:3] AS base, ticker[5:7] AS quote, day_close::DOUBLE AS rate
    FROM daily_closes
    WHERE desk = 'FX Desk' AND regexp_full_match(ticker, '[A-Z]{3}/[A-Z]{3}') AND base != quote
), links AS (
    SELECT run_date, base AS currency, quote AS via, rate, false AS inverted FROM quotes
    UNION ALL
    SELECT run_date, quote, base, 1 / rate, true FROM quotes
), paths AS (
    SELECT DISTINCT run_date, currency, [currency] AS visited, false AS inverted, 1::DOUBLE AS usd_per_unit
    FROM links
    WHERE currency = 'USD'
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT ON (link.run_date, link.currency)
            link.run_date, link.currency, [link.currency] || visited, link.inverted, usd_per_unit * rate
        FROM paths JOIN links link ON link.run_date = paths.run_date AND via = paths.currency
        WHERE NOT list_contains(visited, link.currency)
        ORDER BY via, link.inverted
    )
)
SELECT DISTINCT ON (run_date, currency)
    run_date, currency, len(visited)::INT - 1 AS hops, visited[2] AS via_currency, usd_per_unit
FROM (SELECT DISTINCT run_date, currency FROM links) LEFT JOIN paths USING (run_date, currency)
ORDER BY hops
