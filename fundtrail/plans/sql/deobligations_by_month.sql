SELECT fiscal_year::BIGINT AS fiscal_year,
       month(action_date) AS calendar_month,
       sum(amount)::DOUBLE AS deobligations,
       count(*) AS deobligation_count,
       count(DISTINCT award_id_fain) AS unique_awards
FROM {{_ledger}}
WHERE amount < 0 AND action_date IS NOT NULL
GROUP BY ALL
