SELECT on_date, account_rk, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub FROM turnover
