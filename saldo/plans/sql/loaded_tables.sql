-- Loaded ledger tables and marts over the raw extracts, in DuckDB SQL.
-- This prefix is a WITH list; each check query continues it.
-- Doubles become decimals through their shortest decimal text, rounded half
-- away from zero: 42777026578.07 stays 42777026578.07000000.
WITH
posting_typed AS (
    SELECT
        CASE WHEN regexp_full_match(oper_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try_strptime(oper_date, '%d-%m-%Y')::DATE END AS oper_date,
        credit_account_rk,
        debet_account_rk,
        credit_amount::VARCHAR::DECIMAL(23,8) AS credit_amount,
        debet_amount::VARCHAR::DECIMAL(23,8) AS debet_amount
    FROM ft_posting_f
),
posting_ok AS (
    SELECT * FROM posting_typed
    WHERE oper_date IS NOT NULL AND credit_account_rk IS NOT NULL AND debet_account_rk IS NOT NULL
),
balance_ok AS (
    SELECT on_date, account_rk, currency_rk, balance_out FROM (
        SELECT
            CASE WHEN regexp_full_match(on_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                 THEN try_strptime(on_date, '%d.%m.%Y')::DATE END AS on_date,
            account_rk, currency_rk, balance_out::VARCHAR::DECIMAL(23,8) AS balance_out, line_no
        FROM ft_balance_f
    ) b
    WHERE on_date IS NOT NULL AND account_rk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY line_no DESC) = 1
),
account_typed AS (
    SELECT
        CASE WHEN regexp_full_match(data_actual_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN try_strptime(data_actual_date, '%Y-%m-%d')::DATE END AS data_actual_date,
        CASE WHEN regexp_full_match(data_actual_end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN try_strptime(data_actual_end_date, '%Y-%m-%d')::DATE END AS data_actual_end_date,
        account_rk, account_number, char_type, currency_rk,
        CASE
            WHEN currency_code IS NULL OR currency_code = '' THEN NULL
            WHEN regexp_full_match(regexp_replace(currency_code, '[.-]', '', 'g'), '[0-9]+')
                 AND TRY_CAST(currency_code AS DECIMAL(38,10)) IS NOT NULL THEN
                CASE WHEN trunc(TRY_CAST(currency_code AS DECIMAL(38,10))) < 0
                     THEN '-' || lpad(abs(trunc(TRY_CAST(currency_code AS DECIMAL(38,10))))::HUGEINT::VARCHAR, 2, '0')
                     ELSE CASE WHEN length(trunc(TRY_CAST(currency_code AS DECIMAL(38,10)))::HUGEINT::VARCHAR) >= 3
                               THEN trunc(TRY_CAST(currency_code AS DECIMAL(38,10)))::HUGEINT::VARCHAR
                               ELSE lpad(trunc(TRY_CAST(currency_code AS DECIMAL(38,10)))::HUGEINT::VARCHAR, 3, '0') END
                END
            ELSE substr(currency_code, 1, 3)
        END AS currency_code,
        line_no
    FROM md_account_d
),
account_ok AS (
    SELECT data_actual_date, data_actual_end_date, account_rk, account_number, char_type, currency_rk, currency_code
    FROM account_typed
    WHERE data_actual_date IS NOT NULL AND data_actual_end_date IS NOT NULL AND account_rk IS NOT NULL
      AND account_number IS NOT NULL AND length(account_number) <= 20
      AND char_type IS NOT NULL AND length(char_type) = 1
      AND currency_rk IS NOT NULL AND currency_code IS NOT NULL AND length(currency_code) <= 3
    QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY line_no DESC) = 1
),
rate_ok AS (
    SELECT data_actual_date, data_actual_end_date, currency_rk, reduced_cource, code_iso_num FROM (
        SELECT
            CASE WHEN regexp_full_match(data_actual_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_strptime(data_actual_date, '%Y-%m-%d')::DATE END AS data_actual_date,
            CASE WHEN regexp_full_match(data_actual_end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_strptime(data_actual_end_date, '%Y-%m-%d')::DATE END AS data_actual_end_date,
            currency_rk, reduced_cource::VARCHAR::DECIMAL(14,8) AS reduced_cource, code_iso_num, line_no
        FROM md_exchange_rate_d
    ) r
    WHERE data_actual_date IS NOT NULL AND currency_rk IS NOT NULL
      AND (code_iso_num IS NULL OR length(code_iso_num) <= 3)
    QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY line_no DESC) = 1
),
chart_ok AS (
    SELECT * EXCLUDE (line_no) FROM (
        SELECT chapter, chapter_name, section_number, section_name, subsection_name, ledger1_account,
               ledger1_account_name, ledger_account, ledger_account_name, characteristic,
               CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS start_date,
               CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS end_date,
               line_no
        FROM md_ledger_account_s
    ) c
    WHERE ledger_account IS NOT NULL AND start_date IS NOT NULL
      AND coalesce(length(chapter), 0) <= 1 AND coalesce(length(chapter_name), 0) <= 16
      AND coalesce(length(section_name), 0) <= 22 AND coalesce(length(subsection_name), 0) <= 21
      AND coalesce(length(ledger1_account_name), 0) <= 47 AND coalesce(length(ledger_account_name), 0) <= 153
      AND coalesce(length(characteristic), 0) <= 1
    QUALIFY row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY line_no DESC) = 1
),
span_days AS (
    SELECT d::DATE AS on_date FROM generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) g(d)
),
credit_side AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk, sum(credit_amount) AS credit_amount
    FROM posting_ok WHERE oper_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' GROUP BY 1, 2
),
debit_side AS (
    SELECT oper_date AS on_date, debet_account_rk AS account_rk, sum(debet_amount) AS debet_amount
    FROM posting_ok WHERE oper_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' GROUP BY 1, 2
),
turnover_sums AS (
    SELECT coalesce(c.on_date, d.on_date) AS on_date, coalesce(c.account_rk, d.account_rk) AS account_rk,
           c.credit_amount::DECIMAL(23,8) AS credit_amount, d.debet_amount::DECIMAL(23,8) AS debet_amount
    FROM credit_side c FULL OUTER JOIN debit_side d ON c.on_date = d.on_date AND c.account_rk = d.account_rk
),
turnover_rate AS (
    SELECT t.*,
        coalesce((
            SELECT r.reduced_cource FROM rate_ok r
            WHERE r.currency_rk = (
                SELECT v.currency_rk FROM account_ok v
                WHERE v.account_rk = t.account_rk AND t.on_date BETWEEN v.data_actual_date AND v.data_actual_end_date
                ORDER BY v.data_actual_date DESC LIMIT 1)
              AND r.data_actual_date <= t.on_date
              AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= t.on_date)
            ORDER BY r.data_actual_date DESC LIMIT 1), 1) AS rate
    FROM turnover_sums t
),
turnover AS (
    SELECT on_date, account_rk,
           credit_amount, round(credit_amount * rate, 8)::DECIMAL(23,8) AS credit_amount_rub,
           debet_amount, round(debet_amount * rate, 8)::DECIMAL(23,8) AS debet_amount_rub
    FROM turnover_rate
),
seed AS (
    SELECT b.on_date, b.account_rk, b.balance_out,
        round(b.balance_out * coalesce((
            SELECT r.reduced_cource FROM rate_ok r
            WHERE r.currency_rk = b.currency_rk AND r.data_actual_date <= b.on_date
              AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= b.on_date)
            ORDER BY r.data_actual_date DESC LIMIT 1), 1), 8)::DECIMAL(23,8) AS balance_out_rub
    FROM balance_ok b WHERE b.on_date = DATE '2023-12-31'
),
version_day AS (
    SELECT d.on_date, a.account_rk, a.char_type, a.currency_rk
    FROM span_days d JOIN account_ok a ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY a.account_rk, d.on_date ORDER BY a.data_actual_date DESC) = 1
),
counted_movement AS (
    SELECT t.account_rk, t.on_date, coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0) AS m
    FROM turnover t JOIN version_day v ON v.account_rk = t.account_rk AND v.on_date = t.on_date
),
balance_values AS (
    SELECT v.on_date, v.account_rk, v.currency_rk,
        (coalesce((SELECT s.balance_out FROM seed s WHERE s.account_rk = v.account_rk), 0)
         + CASE v.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END
           * (SELECT coalesce(sum(m.m), 0) FROM counted_movement m
              WHERE m.account_rk = v.account_rk AND m.on_date <= v.on_date))::DECIMAL(23,8) AS balance_out
    FROM version_day v
),
balance_mart AS (
    SELECT b.on_date, b.account_rk, b.balance_out,
        round(b.balance_out * coalesce((
            SELECT r.reduced_cource FROM rate_ok r
            WHERE r.currency_rk = b.currency_rk AND r.data_actual_date <= b.on_date
              AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= b.on_date)
            ORDER BY r.data_actual_date DESC LIMIT 1), 1), 8)::DECIMAL(23,8) AS balance_out_rub
    FROM balance_values b
),
day_rate_any AS (
    SELECT d.on_date,
        (SELECT r.currency_rk FROM rate_ok r
         WHERE d.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
         ORDER BY r.data_actual_date, r.currency_rk LIMIT 1) AS currency_rk,
        coalesce((SELECT r.reduced_cource FROM rate_ok r
         WHERE d.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
         ORDER BY r.data_actual_date, r.currency_rk LIMIT 1), 1)::DECIMAL(14,8) AS rate
    FROM span_days d
),
turnover_as_written AS (
    SELECT t.on_date, t.account_rk,
           t.credit_amount, round(t.credit_amount * r.rate, 8)::DECIMAL(38,8) AS credit_amount_rub,
           t.debet_amount, round(t.debet_amount * r.rate, 8)::DECIMAL(38,8) AS debet_amount_rub
    FROM turnover_sums t JOIN day_rate_any r ON r.on_date = t.on_date
),
seed_as_written AS (
    SELECT b.on_date, b.account_rk, b.balance_out,
           round(b.balance_out * coalesce(r.reduced_cource, 1), 8)::DECIMAL(23,8) AS balance_out_rub
    FROM balance_ok b
    LEFT JOIN rate_ok r ON r.currency_rk = b.currency_rk AND r.data_actual_date <= b.on_date
         AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= b.on_date)
    WHERE b.on_date = DATE '2023-12-31'
),
balance_as_written AS (
    SELECT t.on_date, a.account_rk,
        (coalesce(p.balance_out, 0) + CASE a.char_type
            WHEN 'А' THEN coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0)
            WHEN 'П' THEN coalesce(t.credit_amount, 0) - coalesce(t.debet_amount, 0) END)::DECIMAL(23,8) AS balance_out,
        round((coalesce(p.balance_out, 0) + CASE a.char_type
            WHEN 'А' THEN coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0)
            WHEN 'П' THEN coalesce(t.credit_amount, 0) - coalesce(t.debet_amount, 0) END)::DECIMAL(23,8) * r.rate, 8)::DECIMAL(38,8) AS balance_out_rub
    FROM account_ok a
    JOIN turnover_as_written t ON t.account_rk = a.account_rk AND t.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    LEFT JOIN balance_ok p ON p.account_rk = a.account_rk AND p.on_date = t.on_date - 1
    JOIN day_rate_any r ON r.on_date = t.on_date
),
prefix_end AS (SELECT 1 AS x)
