SELECT * FROM posting_ok
