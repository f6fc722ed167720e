-- uses: parsed_trade_lines
SELECT * EXCLUDE (outcome) FROM parsed_trade_lines WHERE outcome = 'loaded'
