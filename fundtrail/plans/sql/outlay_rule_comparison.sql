SELECT cohort AS initial_obligation_fy,
       count(*) AS award_count,
       sum(summed_outlay)::DOUBLE AS summed_outlays,
       sum(last_outlay)::DOUBLE AS last_outlays,
       sum(max_outlay)::DOUBLE AS max_outlays,
       sum(oldest_outlay)::DOUBLE AS oldest_outlays,
       count(*) FILTER (last_outlay <> max_outlay OR oldest_outlay <> max_outlay) AS disagreeing_awards
FROM {{_funded_awards}}
GROUP BY cohort
