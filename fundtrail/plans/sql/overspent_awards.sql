SELECT award_id_fain,
       gross::DOUBLE AS gross_obligations,
       net::DOUBLE AS net_obligations,
       oldest_outlay::DOUBLE AS outlays,
       (oldest_outlay - net)::DOUBLE AS overspent,
       CASE WHEN cohort IS NULL THEN 'not_funded_in_data'
            WHEN oldest_outlay <= gross THEN 'deobligated_below_outlays'
            ELSE 'outlays_exceed_funding' END AS cause
FROM {{_award_totals}}
WHERE oldest_outlay > net
