SELECT fetched_at, award_id_fain,
       min(fiscal_year) FILTER (federal_action_obligation > 0) AS cohort,
       min(action_date) FILTER (federal_action_obligation > 0) AS funded_on,
       sum(federal_action_obligation) AS net,
       arg_max(total_outlayed_amount_for_overall_award, (fiscal_year, txn_seq)) AS known_outlay,
       coalesce(known_outlay, 0) AS outlay,
       arg_max(cfda_number, (fiscal_year, txn_seq)) AS program
FROM ledger_downloads
WHERE award_id_fain IS NOT NULL
GROUP BY fetched_at, award_id_fain
HAVING cohort IS NOT NULL
