SELECT txn_seq, award_id_fain,
       row_number() OVER history AS action_no,
       coalesce(sum(amount) OVER history, 0)::DOUBLE AS net_to_date,
       last_value(ends IGNORE NULLS) OVER history AS end_date_to_date,
       action_date - lag(action_date) OVER history AS days_since_previous
FROM {{_ledger}}
WHERE award_id_fain IS NOT NULL
WINDOW history AS (PARTITION BY award_id_fain ORDER BY action_date NULLS LAST, file_rank)
