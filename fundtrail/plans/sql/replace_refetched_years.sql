SELECT fiscal_year::BIGINT AS fiscal_year, txn_seq, origin, award_id_fain, action_date,
       federal_action_obligation::DOUBLE AS federal_action_obligation,
       total_outlayed_amount_for_overall_award::DOUBLE AS total_outlayed_amount_for_overall_award,
       period_of_performance_current_end_date, recipient_name
FROM {{_refreshed_ledger}}
