-- The ledger with short names, and each row's rank in file order and from newest to oldest.
SELECT *,
       federal_action_obligation::DECIMAL(30, 2) AS amount,
       total_outlayed_amount_for_overall_award::DECIMAL(30, 2) AS outlay,
       period_of_performance_current_end_date AS ends,
       row_number() OVER (ORDER BY fiscal_year, txn_seq) AS file_rank,
       row_number() OVER (ORDER BY action_date DESC NULLS LAST, fiscal_year, txn_seq) AS age_rank
FROM award_transactions
