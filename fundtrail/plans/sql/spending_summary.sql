SELECT count(*) FILTER (amount IS DISTINCT FROM 0) AS total_transactions,
       count(DISTINCT award_id_fain) AS unique_awards,
       coalesce(array_to_string(list_sort(list(DISTINCT fiscal_year)), ', '), '') AS fiscal_years,
       min(action_date) AS date_start,
       max(action_date) AS date_end,
       coalesce(sum(greatest(amount, 0)), 0)::DOUBLE AS total_obligated,
       coalesce(sum(least(amount, 0)), 0)::DOUBLE AS total_deobligated,
       coalesce(sum(amount), 0)::DOUBLE AS net_obligations,
       coalesce(sum(outlay), 0)::DOUBLE AS total_outlays,
       if(net_obligations > 0, 100 * total_outlays / net_obligations, 0) AS outlay_rate
FROM {{_ledger}}
