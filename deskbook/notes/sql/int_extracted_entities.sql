-- uses: note_sentiment, note_signal, note_driver
SELECT trade.*, sentiment, signal_answer, trade_driver
FROM trading_books trade JOIN note_sentiment USING (notes) JOIN note_signal USING (notes) JOIN note_driver USING (notes)
