WITH years AS (
    SELECT fiscal_year::BIGINT AS fiscal_year, count(*) AS row_count,
           sum(total_obligated_amount)::DOUBLE AS first_choice, sum(award_amount)::DOUBLE AS second_choice,
           coalesce(sum(total_outlayed_amount), 0)::DOUBLE AS paid
    FROM award_summaries
    GROUP BY ALL
)
SELECT fiscal_year, row_count,
       CASE WHEN first_choice > 0 THEN first_choice WHEN second_choice > 0 THEN second_choice END AS total,
       CASE WHEN first_choice > 0 THEN 'total_obligated_amount' WHEN second_choice > 0 THEN 'award_amount' END
           AS total_column,
       if(first_choice > 0, first_choice, NULL) AS obligated,
       if(first_choice > 0, paid, NULL) AS outlayed,
       100 * outlayed / obligated AS outlay_rate
FROM years
