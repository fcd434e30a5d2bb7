SELECT award_id_fain, recipient_name, recipient_city_name, recipient_state_code, awarding_sub_agency_name, fiscal_years,
       obligations::DOUBLE AS obligations, outlays::DOUBLE AS outlays, unspent::DOUBLE AS unspent, outlay_rate,
       first_action_date, last_action_date, transaction_count
FROM {{_rollup}}
