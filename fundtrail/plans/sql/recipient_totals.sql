SELECT recipient_name,
       sum(greatest(amount, 0))::DOUBLE AS obligations,
       sum(least(amount, 0))::DOUBLE AS deobligations,
       coalesce(sum(amount), 0)::DOUBLE AS net_obligations,
       arg_min(recipient_state_code, file_rank) AS state,
       count(DISTINCT award_id_fain) AS unique_awards,
       coalesce(sum(outlay), 0)::DOUBLE AS outlays
FROM {{_ledger}}
WHERE recipient_name IS NOT NULL
GROUP BY ALL
