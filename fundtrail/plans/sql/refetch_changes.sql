WITH versions AS (
    SELECT *, 'old' AS origin FROM award_transactions
    WHERE fiscal_year IN (SELECT fiscal_year FROM refetched_transactions)
    UNION ALL BY NAME
    SELECT * FROM {{_refreshed_ledger}} WHERE origin = 'refetched'
)
SELECT fiscal_year::BIGINT AS fiscal_year, award_id_fain, action_date,
       federal_action_obligation::DOUBLE AS federal_action_obligation,
       count(*) FILTER (origin = 'old') AS old_count,
       count(*) FILTER (origin = 'refetched') AS new_count,
       coalesce(sum(if(origin = 'old', -federal_action_obligation, federal_action_obligation)), 0)::DOUBLE AS net_effect
FROM versions
GROUP BY fiscal_year, award_id_fain, action_date, versions.federal_action_obligation
HAVING old_count <> new_count
