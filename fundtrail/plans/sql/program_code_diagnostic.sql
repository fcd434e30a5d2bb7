WITH codes AS (
    SELECT fiscal_year::BIGINT AS fiscal_year,
           if(cfda_number NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), cfda_number, 'nan') AS cfda_number,
           count(*) AS record_count
    FROM extract_rows
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY fiscal_year ORDER BY record_count DESC, cfda_number) AS code_rank
FROM codes
QUALIFY code_rank <= 20 AND contains(cfda_number, '10.')
