SELECT * FROM account_ok
