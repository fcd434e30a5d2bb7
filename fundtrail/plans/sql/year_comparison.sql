SELECT fiscal_year::BIGINT AS fiscal_year,
       count(DISTINCT award_id_fain) AS unique_awards,
       coalesce(sum(amount), 0)::DOUBLE AS total_obligations,
       coalesce(sum(outlay), 0)::DOUBLE AS total_outlays,
       round_even((coalesce(sum(outlay), 0) * 100000)::DOUBLE / (nullif(sum(amount), 0) * 100)::DOUBLE, 0) / 10
           AS outlay_rate
FROM {{_ledger}}
GROUP BY fiscal_year
QUALIFY count(*) OVER () > 1
