SELECT cohort AS obligation_fy,
       year(end_date) AS expiration_year,
       count(*) AS awards_count,
       sum(net)::DOUBLE AS total_obligations,
       sum(max_outlay)::DOUBLE AS total_outlays,
       greatest(sum(net - max_outlay), 0)::DOUBLE AS unspent_amount
FROM {{_refreshed_awards}}
WHERE end_date IS NOT NULL
GROUP BY ALL
