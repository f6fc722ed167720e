SELECT * FROM trading_books
