-- One row per non-null award id. arg_max and arg_min skip null values.
SELECT award_id_fain,
       min(fiscal_year) FILTER (amount > 0)::BIGINT AS cohort,
       min(action_date) FILTER (amount > 0) AS funded_on,
       count(*) AS transactions,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS gross,
       coalesce(sum(amount), 0) AS net,
       coalesce(arg_max(outlay, file_rank), 0) AS last_outlay,
       coalesce(max(outlay), 0) AS max_outlay,
       coalesce(arg_max(outlay, age_rank), 0) AS oldest_outlay,
       coalesce(sum(outlay), 0) AS summed_outlay,
       arg_min(ends, file_rank) AS first_end_date,
       arg_max(ends, file_rank) AS end_date,
       arg_max(recipient_name, file_rank) AS recipient_name,
       arg_max(recipient_state_code, file_rank) AS recipient_state_code
FROM {{_ledger}}
WHERE award_id_fain IS NOT NULL
GROUP BY award_id_fain
