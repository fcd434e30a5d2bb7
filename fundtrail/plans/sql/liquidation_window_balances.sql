SELECT cohort AS initial_obligation_fy,
       year(end_date) + 5 AS lapse_year,
       CASE WHEN end_date IS NULL THEN 'no_end_date'
            WHEN year(end_date) <= 2020 THEN 'lapsed'
            WHEN year(end_date) <= 2025 THEN 'liquidating'
            ELSE 'active' END AS stage,
       count(*) AS award_count,
       sum(net - last_outlay)::DOUBLE AS unspent
FROM {{_funded_awards}}
WHERE net > last_outlay
GROUP BY ALL
