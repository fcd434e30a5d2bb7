SELECT * FROM {{monthly_totals}}
