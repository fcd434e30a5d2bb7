WITH nets AS (
    SELECT recipient_state_code, fiscal_year, coalesce(sum(amount), 0) AS net,
           sum(net) OVER (PARTITION BY fiscal_year) AS year_net
    FROM {{_ledger}}
    WHERE recipient_state_code IS NOT NULL
    GROUP BY recipient_state_code, fiscal_year
)
SELECT n.recipient_state_code,
       n.fiscal_year::BIGINT AS fiscal_year,
       n.net::DOUBLE AS net_obligations,
       if(n.year_net > 0, 100 * n.net::DOUBLE / n.year_net, 0) AS percent_of_year,
       p.net::DOUBLE AS previous_net,
       if(p.net > 0, 100 * (n.net - p.net)::DOUBLE / p.net, NULL) AS percent_change
FROM nets n
LEFT JOIN nets p ON p.recipient_state_code = n.recipient_state_code AND p.fiscal_year = n.fiscal_year - 1
