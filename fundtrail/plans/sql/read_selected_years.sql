SELECT fiscal_year::BIGINT AS fiscal_year,
       count(*) AS row_count,
       count(DISTINCT award_id_fain) AS unique_awards,
       coalesce(sum(federal_action_obligation), 0)::DOUBLE AS net_obligations,
       min(action_date) AS first_action_date,
       max(action_date) AS last_action_date
FROM award_transactions
WHERE fiscal_year IN (2019, 2023, 2025)
GROUP BY ALL
