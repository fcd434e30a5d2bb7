WITH awards AS (
    SELECT program, outlay >= net AS spent,
           greatest((make_timestamp(epoch_us(fetched_at))::DATE - funded_on) // 365, 0) AS age
    FROM {{_awards_per_download}}
    WHERE net > 0 AND known_outlay IS NOT NULL AND funded_on IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY award_id_fain ORDER BY if(outlay >= net, fetched_at, NULL) NULLS LAST, fetched_at DESC)
), ages AS (
    SELECT program AS cfda_number, age, sum(count(*)) OVER (PARTITION BY program ORDER BY age DESC)::BIGINT AS at_risk,
           count(*) FILTER (spent) AS spent_awards, count(*) FILTER (NOT spent) AS open_awards
    FROM awards GROUP BY program, age
)
SELECT *, 1 - product(1 - spent_awards / at_risk) OVER (PARTITION BY cfda_number ORDER BY age) AS share_fully_spent
FROM ages
