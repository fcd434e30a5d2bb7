WITH ages AS (
    SELECT cohort AS initial_obligation_fy,
           fiscal_year - cohort AS age,
           sum(greatest(amount, 0))::DOUBLE AS obligations,
           sum(least(amount, 0))::DOUBLE AS deobligations,
           count(DISTINCT award_id_fain) FILTER (amount < 0) AS awards_with_deobligations
    FROM {{_ledger}}
    JOIN {{_funded_awards}} USING (award_id_fain)
    GROUP BY ALL
)
SELECT *,
       coalesce(100 * abs(sum(deobligations) OVER so_far) / nullif(sum(obligations) OVER so_far, 0), 0)
           AS cumulative_deobligation_rate
FROM ages
WINDOW so_far AS (PARTITION BY initial_obligation_fy ORDER BY age)
