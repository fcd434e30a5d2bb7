SELECT recipient_state_code,
       sum(greatest(amount, 0))::DOUBLE AS obligations,
       sum(least(amount, 0))::DOUBLE AS deobligations,
       sum(amount)::DOUBLE AS net_obligations,
       count(DISTINCT award_id_fain) AS unique_awards,
       coalesce(sum(outlay), 0)::DOUBLE AS outlays
FROM {{_ledger}}
WHERE recipient_state_code IS NOT NULL
GROUP BY ALL
HAVING sum(amount) <> 0
