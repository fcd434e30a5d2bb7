SELECT fiscal_month_num,
       fiscal_month_name AS month,
       avg(outlay_rate) AS avg_outlay_rate,
       sum(net)::DOUBLE AS total_obligations
FROM {{fiscal_year_to_date}}
JOIN {{_fiscal_months}} USING (fiscal_year, fiscal_month_num, fiscal_month_name)
GROUP BY ALL
