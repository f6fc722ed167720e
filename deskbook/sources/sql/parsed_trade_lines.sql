WITH split AS (
    SELECT *,
        regexp_full_match(raw_line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){8}') AS nine_fields,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        ) AS field
    FROM trade_csv_lines
), typed AS (
    SELECT *,
        if(regexp_full_match(field[1], '-?[0-9]+'), TRY_CAST(field[1] AS BIGINT), NULL) AS trade_id,
        if(regexp_full_match(field[2], '\d{4}-\d\d-\d\d') AND field[2] >= '0001', TRY_CAST(field[2] AS DATE), NULL)
            AS trade_date,
        field[3] AS trader_name, field[4] AS desk, field[5] AS ticker,
        if(regexp_full_match(field[6], '-?[0-9]+'), TRY_CAST(field[6] AS BIGINT), NULL) AS quantity,
        if(regexp_full_match(field[7], '-?\d{1,14}(\.\d{1,4})?'), TRY_CAST(field[7] AS DECIMAL(18, 4)), NULL) AS price,
        field[8] AS trade_type, field[9] AS notes
    FROM split
)
SELECT * EXCLUDE (raw_line, nine_fields, field),
    CASE
        WHEN line_no = 1 OR raw_line = '' THEN 'skipped'
        WHEN nine_fields
            AND (field[1] IS NULL) = (trade_id IS NULL) AND (field[2] IS NULL) = (trade_date IS NULL)
            AND (field[6] IS NULL) = (quantity IS NULL) AND (field[7] IS NULL) = (price IS NULL) THEN 'loaded'
        ELSE 'rejected'
    END AS outcome
FROM typed
