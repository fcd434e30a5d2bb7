SELECT fiscal_year::BIGINT AS fiscal_year,
       -sum(least(amount, 0))::DOUBLE AS total_deobligation_amount,
       sum(greatest(amount, 0))::DOUBLE AS total_obligation_amount,
       if(total_obligation_amount > 0, 100 * total_deobligation_amount / total_obligation_amount, 0)
           AS deobligation_rate,
       count(*) FILTER (amount < 0) AS deobligation_count,
       count(DISTINCT [award_id_fain]) FILTER (amount < 0) AS awards_with_deobligations,
       count(DISTINCT [award_id_fain]) AS total_awards,
       100 * awards_with_deobligations / total_awards AS percent_awards_deobligated
FROM {{_ledger}}
GROUP BY fiscal_year
HAVING deobligation_count > 0
