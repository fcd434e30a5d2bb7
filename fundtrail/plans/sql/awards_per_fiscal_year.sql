SELECT fiscal_year, count(*) AS award_count
FROM (SELECT unnest(years)::BIGINT AS fiscal_year FROM {{_rollup}})
GROUP BY fiscal_year
