SELECT cohort AS initial_obligation_fy,
       count(*) AS award_count,
       count(*) FILTER (end_date > first_end_date) AS extended_awards,
       count(*) FILTER (end_date < first_end_date) AS shortened_awards,
       avg(end_date - first_end_date) FILTER (end_date > first_end_date) AS mean_extension_days,
       sum(if(end_date > first_end_date, net - last_outlay, 0))::DOUBLE AS extended_unspent
FROM {{_funded_awards}}
WHERE end_date IS NOT NULL
GROUP BY cohort
