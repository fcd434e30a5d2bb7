WITH summaries AS (
    SELECT award_id_fain, first(total ORDER BY fiscal_year DESC, total DESC) FILTER (total IS NOT NULL) AS stated
    FROM (SELECT *, coalesce(total_obligated_amount, award_amount) AS total FROM award_summaries)
    WHERE award_id_fain IS NOT NULL
    GROUP BY award_id_fain
)
SELECT award_id_fain,
       net::DOUBLE AS ledger_net,
       stated::DOUBLE AS summary_total,
       (stated - net)::DOUBLE AS difference,
       CASE WHEN s.award_id_fain IS NULL THEN 'ledger_only'
            WHEN l.award_id_fain IS NULL THEN 'summary_only'
            WHEN stated IS NULL THEN 'no_summary_total'
            WHEN stated = net THEN 'match'
            ELSE 'differs' END AS outcome
FROM {{_award_totals}} l
FULL JOIN summaries s USING (award_id_fain)
