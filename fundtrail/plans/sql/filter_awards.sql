SELECT award_id_fain, recipient_name, recipient_city_name, recipient_state_code, fiscal_years,
       obligations::DOUBLE AS obligations, outlays::DOUBLE AS outlays, unspent::DOUBLE AS unspent
FROM {{_rollup}}
WHERE recipient_state_code IN ('IA', 'MN', 'NE') AND list_has_any(years, [2023, 2024]) AND unspent > 0
