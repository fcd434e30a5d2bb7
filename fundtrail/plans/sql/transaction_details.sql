SELECT txn_seq, age_rank AS position, award_id_fain, recipient_name, recipient_state_code, recipient_city_name,
       strftime(action_date, '%Y-%m-%d') AS action_date,
       amount::DOUBLE AS federal_action_obligation,
       award_description, awarding_sub_agency_name,
       fiscal_year::BIGINT AS fiscal_year,
       outlay::DOUBLE AS total_outlayed_amount_for_overall_award,
       CASE sign(amount) WHEN 1 THEN 'Obligation' WHEN -1 THEN 'Deobligation' ELSE 'Zero' END AS transaction_type
FROM {{_ledger}}
