-- What approx_unique_awards estimates.
SELECT recipient_state_code, fiscal_year,
       count(*) AS row_count,
       count(DISTINCT award_id_fain) AS unique_awards,
       count(DISTINCT recipient_name) AS unique_recipients
FROM award_transactions
WHERE recipient_state_code IS NOT NULL
GROUP BY CUBE (recipient_state_code, fiscal_year)
