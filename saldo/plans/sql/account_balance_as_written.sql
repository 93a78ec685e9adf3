SELECT on_date, account_rk, balance_out, balance_out_rub FROM balance_as_written
