-- uses: check_models
SELECT * RENAME (model_name AS table_name) FROM check_models WHERE check_kind = 'relationships'
