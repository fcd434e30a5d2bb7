SELECT fiscal_year::BIGINT AS fiscal_year,
       count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE award_transactions)) AS column_count,
       coalesce(sum(amount), 0)::DOUBLE AS total_obligations,
       count(DISTINCT award_id_fain) AS unique_awards,
       CASE WHEN count(action_date) > 0 THEN 'action_date'
            WHEN count(period_of_performance_start_date) > 0 THEN 'period_of_performance_start_date'
            WHEN count(ends) > 0 THEN 'period_of_performance_current_end_date' END AS date_column,
       coalesce(min(action_date), min(period_of_performance_start_date), min(ends)) AS date_start,
       coalesce(max(action_date), max(period_of_performance_start_date), max(ends)) AS date_end
FROM {{_ledger}}
GROUP BY fiscal_year
