SELECT cohort AS initial_obligation_fy,
       2025 - cohort AS years_elapsed,
       count(*) AS total_awards,
       sum(net)::DOUBLE AS total_obligations,
       sum(last_outlay)::DOUBLE AS total_outlays,
       if(total_obligations > 0, 100 * total_outlays / total_obligations, 0) AS overall_outlay_rate,
       count(*) FILTER (expired) AS expired_awards,
       sum(if(expired, net, 0))::DOUBLE AS expired_obligations,
       sum(if(expired, last_outlay, 0))::DOUBLE AS expired_outlays,
       if(expired_obligations > 0, 100 * expired_outlays / expired_obligations, 0) AS expired_outlay_rate,
       count(*) FILTER (NOT expired) AS active_awards,
       sum(if(NOT expired, net, 0))::DOUBLE AS active_obligations,
       sum(if(NOT expired, last_outlay, 0))::DOUBLE AS active_outlays,
       if(active_obligations > 0, 100 * active_outlays / active_obligations, 0) AS active_outlay_rate,
       overall_outlay_rate AS percent_outlayed,
       if(total_obligations > 0, 100 * sum(if(expired, net - last_outlay, 0))::DOUBLE / total_obligations, 0)
           AS percent_expired_unspent,
       if(total_obligations > 0, 100 * sum(if(NOT expired, net - last_outlay, 0))::DOUBLE / total_obligations, 0)
           AS percent_active_unspent
FROM (SELECT *, end_date <= DATE '2025-12-31' AS expired FROM {{_funded_awards}})
GROUP BY cohort
