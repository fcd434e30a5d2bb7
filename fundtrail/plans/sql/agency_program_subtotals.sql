SELECT (3 - grouping(awarding_agency_name) - grouping(cfda_number) - grouping(fiscal_year))::BIGINT AS depth,
       awarding_agency_name,
       cfda_number,
       fiscal_year::BIGINT AS fiscal_year,
       sum(greatest(amount, 0))::DOUBLE AS obligations,
       sum(least(amount, 0))::DOUBLE AS deobligations,
       coalesce(sum(amount), 0)::DOUBLE AS net_obligations,
       count(DISTINCT award_id_fain) AS unique_awards
FROM {{_ledger}}
GROUP BY ROLLUP (awarding_agency_name, cfda_number, fiscal_year)
HAVING count(*) > 0
