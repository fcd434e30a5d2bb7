-- Per cohort, what was unspent in an earlier download of a year, and how much of it the very last one shows as paid.
WITH readings AS (
    SELECT cohort, fiscal_year, award_id_fain, epoch(fetched_at) AS seconds,
           greatest(net - max(total_outlayed_amount_for_overall_award), 0)::DOUBLE AS balance
    FROM refetched_transactions
    JOIN {{_funded_awards}} USING (award_id_fain)
    WHERE total_outlayed_amount_for_overall_award IS NOT NULL
    GROUP BY cohort, fiscal_year, award_id_fain, fetched_at, net
)
SELECT cohort,
       (later.seconds - earlier.seconds) / 86400 / 365.25 AS years_between,
       sum(earlier.balance) AS unspent,
       sum(earlier.balance - later.balance) AS paid
FROM readings earlier
JOIN readings later USING (cohort, fiscal_year, award_id_fain)
WHERE earlier.seconds < later.seconds AND later.seconds = (SELECT max(seconds) FROM readings)
GROUP BY ALL
