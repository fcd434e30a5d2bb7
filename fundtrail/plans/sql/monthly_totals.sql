SELECT coalesce(strftime(action_date, '%Y-%m'), 'NaT') AS month,
       sum(greatest(amount, 0))::DOUBLE AS obligations,
       sum(least(amount, 0))::DOUBLE AS deobligations,
       coalesce(sum(amount), 0)::DOUBLE AS net_obligations,
       count(award_id_fain) AS transaction_count,
       coalesce(sum(outlay), 0)::DOUBLE AS outlays
FROM {{_ledger}}
GROUP BY ALL
