, report_account AS (
    SELECT * FROM account_ok
    WHERE data_actual_date <= DATE '2024-01-31' AND data_actual_end_date >= DATE '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1
),
report_chart AS (
    SELECT * FROM chart_ok
    WHERE start_date <= DATE '2024-01-31' AND (end_date IS NULL OR end_date >= DATE '2024-01-01')
    QUALIFY row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) = 1
),
opening AS (SELECT account_rk, sum(balance_out_rub) AS v FROM seed GROUP BY 1),
period_turnover AS (
    SELECT account_rk, sum(debet_amount_rub) AS d, sum(credit_amount_rub) AS c FROM turnover
    WHERE on_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' GROUP BY 1
),
closing AS (SELECT account_rk, sum(balance_out_rub) AS v FROM balance_mart WHERE on_date = DATE '2024-01-31' GROUP BY 1)
SELECT DATE '2024-01-01' AS from_date, DATE '2024-01-31' AS to_date, ch.chapter,
       ch.ledger_account::VARCHAR AS ledger_account, a.char_type AS characteristic,
       sum(CASE WHEN a.currency_code IN ('810', '643') THEN coalesce(o.v, 0) ELSE 0 END)::DECIMAL(23,8) AS balance_in_rub,
       sum(CASE WHEN a.currency_code IN ('810', '643') THEN 0 ELSE coalesce(o.v, 0) END)::DECIMAL(23,8) AS balance_in_val,
       sum(coalesce(o.v, 0))::DECIMAL(23,8) AS balance_in_total,
       sum(CASE WHEN a.currency_code IN ('810', '643') THEN coalesce(t.d, 0) ELSE 0 END)::DECIMAL(23,8) AS turn_deb_rub,
       sum(CASE WHEN a.currency_code IN ('810', '643') THEN 0 ELSE coalesce(t.d, 0) END)::DECIMAL(23,8) AS turn_deb_val,
       sum(coalesce(t.d, 0))::DECIMAL(23,8) AS turn_deb_total,
       sum(CASE WHEN a.currency_code IN ('810', '643') THEN coalesce(t.c, 0) ELSE 0 END)::DECIMAL(23,8) AS turn_cre_rub,
       sum(CASE WHEN a.currency_code IN ('810', '643') THEN 0 ELSE coalesce(t.c, 0) END)::DECIMAL(23,8) AS turn_cre_val,
       sum(coalesce(t.c, 0))::DECIMAL(23,8) AS turn_cre_total,
       sum(CASE WHEN a.currency_code IN ('810', '643') THEN coalesce(cl.v, 0) ELSE 0 END)::DECIMAL(23,8) AS balance_out_rub,
       sum(CASE WHEN a.currency_code IN ('810', '643') THEN 0 ELSE coalesce(cl.v, 0) END)::DECIMAL(23,8) AS balance_out_val,
       sum(coalesce(cl.v, 0))::DECIMAL(23,8) AS balance_out_total
FROM report_account a
LEFT JOIN report_chart ch ON substr(a.account_number, 1, 5) = ch.ledger_account::VARCHAR
LEFT JOIN opening o ON o.account_rk = a.account_rk
LEFT JOIN period_turnover t ON t.account_rk = a.account_rk
LEFT JOIN closing cl ON cl.account_rk = a.account_rk
GROUP BY ch.chapter, ch.ledger_account, a.char_type
