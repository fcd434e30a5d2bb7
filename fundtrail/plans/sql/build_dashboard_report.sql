SELECT section, record_count, coalesce(total, 0)::DOUBLE AS control_total
FROM (
    SELECT 'summary' AS section, count(*) AS record_count, sum(net_obligations) AS total FROM {{spending_summary}}
    UNION ALL SELECT 'monthly_data', count(*), sum(obligations) FROM {{monthly_totals}}
    UNION ALL SELECT 'state_data', count(*), sum(outlays) FROM {{state_totals}}
    UNION ALL SELECT 'top_recipients', count(*), sum(net_obligations) FROM {{top_recipients}}
    UNION ALL SELECT 'year_comparison', count(*), sum(unique_awards) FROM {{year_comparison}}
    UNION ALL SELECT 'cyclical_data', count(*), sum(cumulative_obligations) FROM {{fiscal_year_to_date}}
    UNION ALL SELECT 'outlay_by_obligation_year', count(*), sum(expired_outlays) FROM {{cohort_outlays}}
    UNION ALL SELECT 'money_expiration', count(*), sum(unspent_amount) FROM {{money_expiration}}
    UNION ALL SELECT 'deobligation_analysis', count(*), sum(total_deobligation_amount) FROM {{deobligations_by_year}}
    UNION ALL SELECT 'outlay_progression', count(*), sum(avg_outlay_rate) FROM {{outlay_progression}}
    UNION ALL SELECT 'transactions', count(*), sum(federal_action_obligation) FROM award_transactions
    UNION ALL SELECT 'metadata', 1, count(DISTINCT fiscal_year) FROM award_transactions
)
