SELECT on_date, currency_rk, rate FROM day_rate_any
