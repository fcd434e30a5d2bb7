SELECT fiscal_year::BIGINT AS fiscal_year,
       CASE WHEN award_id_fain IS NULL THEN 'no_award_id'
            WHEN cohort IS NULL THEN 'not_funded_in_data'
            WHEN end_date IS NULL THEN 'no_end_date'
            ELSE 'covered' END AS coverage,
       count(*) AS row_count,
       count(DISTINCT award_id_fain) AS unique_awards,
       coalesce(sum(amount), 0)::DOUBLE AS net_obligations
FROM {{_ledger}}
LEFT JOIN {{_award_totals}} USING (award_id_fain)
GROUP BY ALL
