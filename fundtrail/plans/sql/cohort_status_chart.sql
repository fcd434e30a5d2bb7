SELECT cohort AS initial_obligation_fy,
       sum(net)::DOUBLE AS total_obligations,
       sum(last_outlay)::DOUBLE AS outlayed,
       sum(net - last_outlay)::DOUBLE AS not_yet_outlayed,
       if(total_obligations > 0, 100 * outlayed / total_obligations, 0) AS percent_outlayed,
       100 - percent_outlayed AS percent_not_yet_outlayed
FROM {{_funded_awards}}
GROUP BY cohort
