SELECT award_id_fain, transactions AS transaction_count, cohort AS initial_obligation_fy,
       net::DOUBLE AS net_obligations, last_outlay::DOUBLE AS outlays, (net - last_outlay)::DOUBLE AS unspent, end_date
FROM {{_award_totals}}
