SELECT * FROM weights_table
