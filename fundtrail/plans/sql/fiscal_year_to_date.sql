WITH running AS (
    SELECT *, sum(net) OVER so_far AS net_so_far, sum(paid) OVER so_far AS paid_so_far
    FROM {{_fiscal_months}}
    WINDOW so_far AS (PARTITION BY fiscal_year ORDER BY fiscal_month_num)
)
SELECT fiscal_year, fiscal_month_num, fiscal_month_name,
       net::DOUBLE AS monthly_obligations,
       paid::DOUBLE AS monthly_outlays,
       net_so_far::DOUBLE AS cumulative_obligations,
       paid_so_far::DOUBLE AS cumulative_outlays,
       if(net_so_far > 0, round_even((paid_so_far * 100000)::DOUBLE / (net_so_far * 100)::DOUBLE, 0) / 10, 0)
           AS outlay_rate
FROM running
