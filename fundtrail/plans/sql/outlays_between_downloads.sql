WITH downloads AS (
    SELECT *, 0::BIGINT AS download_no FROM award_transactions
    UNION ALL BY NAME
    SELECT *, dense_rank() OVER (PARTITION BY fiscal_year ORDER BY fetched_at) AS download_no
    FROM refetched_transactions
),
readings AS (
    SELECT fiscal_year, award_id_fain, download_no,
           max(total_outlayed_amount_for_overall_award)::DECIMAL(30, 2) AS reading
    FROM downloads
    GROUP BY ALL
    HAVING reading IS NOT NULL
)
SELECT n.fiscal_year::BIGINT AS fiscal_year, n.award_id_fain, n.download_no, p.download_no AS previous_download_no,
       p.reading::DOUBLE AS previous_outlay, n.reading::DOUBLE AS outlay,
       (n.reading - p.reading)::DOUBLE AS paid_between
FROM readings n
JOIN readings p ON p.fiscal_year = n.fiscal_year AND p.award_id_fain = n.award_id_fain AND p.download_no < n.download_no
QUALIFY p.download_no = max(p.download_no) OVER (PARTITION BY n.fiscal_year, n.award_id_fain, n.download_no)
    AND n.reading <> p.reading
