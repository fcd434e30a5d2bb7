-- Every date and amount field of the raw records, with its typed value.
WITH fields AS (
    SELECT txn_seq, fiscal_year, column_name, text, trim(text, ' ') AS bare
    FROM extract_rows
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        action_date, period_of_performance_start_date, period_of_performance_current_end_date, last_modified_date,
        federal_action_obligation, total_outlayed_amount_for_overall_award, non_federal_funding_amount,
        face_value_of_loan))
)
SELECT txn_seq, fiscal_year, column_name, text,
       text IS NULL OR text IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') AS missing,
       CASE
           WHEN NOT ends_with(column_name, 'date') OR contains(bare, '0000') THEN NULL
           WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
           THEN try_strptime(bare, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])::DATE
       END AS day,
       CASE
           WHEN NOT ends_with(column_name, 'date') AND regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           THEN TRY_CAST(TRY_CAST(bare AS DECIMAL(38, 12)) AS DECIMAL(18, 2))::DOUBLE
       END AS amount
FROM fields
