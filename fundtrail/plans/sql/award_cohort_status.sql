SELECT award_id_fain,
       cohort AS initial_obligation_fy,
       funded_on AS first_obligation_date,
       net::DOUBLE AS net_obligations,
       last_outlay::DOUBLE AS outlays,
       end_date,
       CASE WHEN end_date <= DATE '2025-12-31' THEN 'expired' WHEN end_date IS NOT NULL THEN 'active' END AS status,
       year(end_date) AS expiration_year
FROM {{_funded_awards}}
