SELECT cohort AS obligation_fy,
       year(end_date) AS expiration_year,
       greatest(sum(net - max_outlay), 0)::DOUBLE AS unspent_amount,
       sum(net)::DOUBLE AS total_obligations,
       sum(max_outlay)::DOUBLE AS total_outlays,
       count(*) AS awards_count,
       if(total_obligations > 0, 100 * unspent_amount / total_obligations, 0) AS percent_unspent
FROM {{_funded_awards}}
WHERE end_date IS NOT NULL
GROUP BY obligation_fy, expiration_year
