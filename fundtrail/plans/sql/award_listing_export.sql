SELECT award_id_fain, recipient_name, recipient_city_name, recipient_state_code,
       concat_ws(', ', recipient_city_name, recipient_state_code) AS location,
       obligated, outlayed, unspent_text AS unspent, outlay_percent, fiscal_years
FROM {{_listing}}
