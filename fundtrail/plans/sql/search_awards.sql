SELECT award_id_fain, recipient_name, recipient_city_name, recipient_state_code, obligations, outlays, unspent
FROM {{award_rollup}}
WHERE recipient_name ILIKE '%dairy%' OR recipient_city_name ILIKE '%dairy%' OR award_id_fain ILIKE '%dairy%'
