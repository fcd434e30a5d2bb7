-- The award browser's table, with exact money.
SELECT *,
       obligations - outlays AS unspent,
       CASE WHEN obligations > 0 THEN 100 * outlays::DOUBLE / obligations::DOUBLE ELSE 0 END AS outlay_rate,
       array_to_string(years, ', ') AS fiscal_years
FROM (
    SELECT award_id_fain,
           first(recipient_name ORDER BY age_rank) AS recipient_name,
           first(recipient_city_name ORDER BY age_rank) AS recipient_city_name,
           first(recipient_state_code ORDER BY age_rank) AS recipient_state_code,
           first(awarding_sub_agency_name ORDER BY age_rank) AS awarding_sub_agency_name,
           list_sort(list(DISTINCT fiscal_year)) AS years,
           coalesce(sum(amount), 0) AS obligations,
           coalesce(arg_max(outlay, age_rank), 0) AS outlays,
           min(action_date) AS first_action_date,
           max(action_date) AS last_action_date,
           count(*) AS transaction_count
    FROM {{_ledger}}
    GROUP BY award_id_fain
)
