WITH typed AS (
    SELECT txn_seq, map(list(column_name), list(day)) AS days, map(list(column_name), list(amount)) AS amounts
    FROM {{_extract_values}}
    GROUP BY txn_seq
),
records AS (
    SELECT *, ['', 'NA', 'N/A', 'NULL', 'null', 'NaN'] AS no_value FROM extract_rows WHERE cfda_number = '10.868'
)
SELECT txn_seq,
       fiscal_year::BIGINT AS fiscal_year,
       if(award_id_fain IN no_value, NULL, award_id_fain) AS award_id_fain,
       days['action_date'] AS action_date,
       amounts['federal_action_obligation'] AS federal_action_obligation,
       amounts['total_outlayed_amount_for_overall_award'] AS total_outlayed_amount_for_overall_award,
       days['period_of_performance_start_date'] AS period_of_performance_start_date,
       days['period_of_performance_current_end_date'] AS period_of_performance_current_end_date,
       if(recipient_name IN no_value, NULL, recipient_name) AS recipient_name,
       if(recipient_state_code IN no_value, NULL, recipient_state_code) AS recipient_state_code,
       if(assistance_type_code IN no_value, NULL, assistance_type_code) AS assistance_type_code,
       amounts['non_federal_funding_amount'] AS non_federal_funding_amount,
       amounts['face_value_of_loan'] AS face_value_of_loan,
       days['last_modified_date'] AS last_modified_date
FROM records
JOIN typed USING (txn_seq)
