SELECT fiscal_year::BIGINT AS fiscal_year,
       (month(action_date) + 2) % 12 + 1 AS fiscal_month_num,
       strftime(action_date, '%b') AS fiscal_month_name,
       coalesce(sum(amount), 0) AS net,
       coalesce(sum(outlay), 0) AS paid,
       count(award_id_fain) AS transaction_count
FROM {{_ledger}}
WHERE action_date IS NOT NULL
GROUP BY ALL
