SELECT * FROM balance_ok
