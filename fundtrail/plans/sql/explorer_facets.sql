WITH choices AS (
    SELECT 'state' AS facet, recipient_state_code AS value FROM {{_rollup}}
    UNION
    SELECT 'fiscal_year', fiscal_year::VARCHAR FROM award_transactions
)
SELECT facet,
       row_number() OVER (PARTITION BY facet ORDER BY coalesce(value, 'null'), value NULLS LAST) AS position,
       value
FROM choices
