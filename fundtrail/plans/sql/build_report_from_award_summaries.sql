-- The summaries stand in for the ledger. Outlays and end dates are each dealt out again in ascending order within an
-- award's year, so that "last in file order" picks the largest value of the latest year for both.
WITH ranked AS (
    SELECT *,
           row_number() OVER (ORDER BY award_id_fain, fiscal_year, total_outlayed_amount) AS by_outlay,
           row_number() OVER (ORDER BY award_id_fain, fiscal_year, period_of_performance_current_end_date) AS by_end
    FROM award_summaries
),
award_transactions AS MATERIALIZED (
    SELECT s.by_outlay AS txn_seq, s.fiscal_year, s.award_id_fain, NULL::DATE AS action_date,
           s.total_obligated_amount AS federal_action_obligation,
           s.total_outlayed_amount AS total_outlayed_amount_for_overall_award,
           e.period_of_performance_current_end_date, s.recipient_name, s.recipient_state_code
    FROM ranked s
    JOIN ranked e ON e.by_end = s.by_outlay
)
SELECT * FROM {{build_dashboard_report}} WHERE section <> 'monthly_data'
UNION ALL
SELECT 'monthly_data', 0, 0
