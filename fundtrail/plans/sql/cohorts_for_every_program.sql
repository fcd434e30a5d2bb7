WITH awards AS (
    SELECT cfda_number, award_id_fain,
           min(fiscal_year) FILTER (amount > 0)::BIGINT AS initial_obligation_fy,
           sum(amount) AS net,
           coalesce(arg_max(outlay, file_rank), 0) AS paid,
           arg_max(ends, file_rank) <= DATE '2025-12-31' AS expired
    FROM {{_ledger}}
    WHERE cfda_number IS NOT NULL AND award_id_fain IS NOT NULL
    GROUP BY cfda_number, award_id_fain
    HAVING max(amount) > 0
)
SELECT cfda_number, initial_obligation_fy,
       count(*) AS total_awards,
       sum(net)::DOUBLE AS total_obligations,
       sum(paid)::DOUBLE AS total_outlays,
       sum(if(expired, net - paid, 0))::DOUBLE AS expired_unspent,
       sum(if(NOT expired, net - paid, 0))::DOUBLE AS active_unspent,
       if(total_obligations > 0, 100 * total_outlays / total_obligations, 0) AS percent_outlayed
FROM awards
GROUP BY cfda_number, initial_obligation_fy
