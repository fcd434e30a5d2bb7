SELECT row_number() OVER (ORDER BY net_obligations DESC, recipient_name) AS position, *
FROM {{recipient_totals}}
QUALIFY position <= 20
