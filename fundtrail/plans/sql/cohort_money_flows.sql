WITH numbers AS (SELECT fetched_at, row_number() OVER (ORDER BY fetched_at) AS n FROM ledger_downloads GROUP BY 1),
     awards AS (FROM {{_awards_per_download}} JOIN numbers USING (fetched_at)),
     earlier AS (SELECT n + 1 AS n, award_id_fain, cohort, net, outlay FROM awards WHERE n < (SELECT max(n) FROM numbers))
SELECT n AS download_no, cohort::BIGINT AS initial_obligation_fy,
       coalesce(sum(e.net - e.outlay), 0)::DOUBLE AS opening,
       sum(greatest(a.net - coalesce(e.net, 0), 0))::DOUBLE AS committed,
       sum(greatest(coalesce(e.net, 0) - a.net, 0))::DOUBLE AS cancelled,
       sum(greatest(a.outlay - coalesce(e.outlay, 0)::DECIMAL(38, 2), 0))::DOUBLE AS paid,
       sum(greatest(coalesce(e.outlay, 0)::DECIMAL(38, 2) - a.outlay, 0))::DOUBLE AS corrected,
       coalesce(sum(e.net - e.outlay) FILTER (a.net IS NULL), 0)::DOUBLE AS withdrawn,
       coalesce(sum(a.net - a.outlay), 0)::DOUBLE AS closing
FROM awards AS a FULL JOIN earlier AS e USING (n, award_id_fain, cohort)
GROUP BY 1, 2
