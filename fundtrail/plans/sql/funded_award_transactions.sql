SELECT txn_seq, fiscal_year::BIGINT AS fiscal_year, award_id_fain, action_date,
       amount::DOUBLE AS federal_action_obligation
FROM {{_ledger}}
QUALIFY max(amount) OVER (PARTITION BY award_id_fain) > 0
