SELECT * FROM rate_ok
