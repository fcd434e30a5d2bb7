SELECT txn_seq,
       fiscal_year::BIGINT AS fiscal_year,
       coalesce(strftime(action_date, '%Y-%m'), 'NaT') AS month,
       year(action_date) AS calendar_year,
       month(action_date) AS fiscal_month,
       (month(action_date) + 2) % 12 + 1 AS fiscal_month_num,
       strftime(action_date, '%b') AS fiscal_month_name,
       year(action_date) + if(month(action_date) >= 10, 1, 0) AS date_fiscal_year,
       CASE sign(amount) WHEN 1 THEN 'Obligation' WHEN -1 THEN 'Deobligation' ELSE 'Zero' END AS transaction_type
FROM {{_ledger}}
