SELECT fiscal_year::BIGINT AS fiscal_year,
       strftime(action_date, '%Y-%m') AS month,
       sum(greatest(amount, 0))::DOUBLE AS obligations,
       sum(least(amount, 0))::DOUBLE AS deobligations,
       count(award_id_fain) AS transaction_count
FROM {{_ledger}}
WHERE action_date IS NOT NULL
GROUP BY ALL
