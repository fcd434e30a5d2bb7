WITH totals AS (
    SELECT fiscal_year, 'recipient' AS list_name, recipient_name AS name, sum(federal_action_obligation) AS net
    FROM award_transactions GROUP BY ALL
    UNION ALL
    SELECT fiscal_year, 'state', recipient_state_code, sum(federal_action_obligation)
    FROM award_transactions GROUP BY ALL
)
SELECT fiscal_year::BIGINT AS fiscal_year, list_name,
       row_number() OVER (PARTITION BY fiscal_year, list_name ORDER BY coalesce(net, 0) DESC, name) AS position,
       if(list_name = 'state', name, name[:50]) AS label,
       coalesce(net, 0)::DOUBLE AS total
FROM totals
WHERE name IS NOT NULL
QUALIFY position <= 10
