WITH tallies AS (
    SELECT fiscal_year, column_name, text, missing, day IS NOT NULL OR amount IS NOT NULL AS valid, count(*) AS tally
    FROM {{_extract_values}}
    GROUP BY ALL
)
SELECT fiscal_year::BIGINT AS fiscal_year,
       column_name,
       sum(if(missing, tally, 0))::BIGINT AS missing_count,
       sum(if(valid, tally, 0))::BIGINT AS valid_count,
       sum(if(missing OR valid, 0, tally))::BIGINT AS invalid_count,
       first(text ORDER BY tally DESC, text) FILTER (NOT missing AND NOT valid) AS commonest_invalid
FROM tallies
GROUP BY ALL
