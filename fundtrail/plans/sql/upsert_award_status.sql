SELECT award_id_fain,
       CASE WHEN o.cohort IS NULL THEN 'inserted'
            WHEN n.cohort IS NULL THEN 'deleted'
            WHEN o.cohort = n.cohort AND o.net = n.net AND o.last_outlay = n.last_outlay
                 AND o.end_date IS NOT DISTINCT FROM n.end_date THEN 'unchanged'
            ELSE 'updated' END AS change,
       o.cohort AS previous_fy,
       n.cohort AS initial_obligation_fy,
       n.net::DOUBLE AS net_obligations,
       n.last_outlay::DOUBLE AS outlays,
       n.end_date
FROM {{_funded_awards}} o
FULL JOIN {{_refreshed_awards}} n USING (award_id_fain)
