WITH checked AS (
    SELECT fiscal_year, amount,
           award_id_fain IS NULL AS no_award_id,
           action_date IS NULL AS no_action_date,
           amount IS NULL AS no_amount,
           outlay IS NULL AS no_outlay,
           ends IS NULL AS no_end_date,
           recipient_name IS NULL AS no_recipient,
           recipient_state_code IS NULL AS no_state,
           action_date NOT BETWEEN make_date(fiscal_year - 1, 10, 1) AND make_date(fiscal_year, 9, 30)
               AS outside_fiscal_year,
           ends < period_of_performance_start_date AS ends_before_start
    FROM {{_ledger}}
)
SELECT fiscal_year::BIGINT AS fiscal_year, check_name,
       count(*) AS checked_rows,
       count(*) FILTER (failed) AS failed_rows,
       coalesce(sum(abs(amount)) FILTER (failed), 0)::DOUBLE AS failed_amount
FROM checked UNPIVOT INCLUDE NULLS (failed FOR check_name IN (COLUMNS(* EXCLUDE (fiscal_year, amount))))
GROUP BY ALL
