SELECT fiscal_year, fiscal_month_num, fiscal_month_name,
       net::DOUBLE AS monthly_obligations, paid::DOUBLE AS monthly_outlays, transaction_count
FROM {{_fiscal_months}}
