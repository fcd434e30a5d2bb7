SELECT view_id, position, award_id_fain, recipient_name, recipient_city_name, recipient_state_code,
       obligations::DOUBLE AS obligations, outlays::DOUBLE AS outlays, unspent::DOUBLE AS unspent,
       outlay_rate, fiscal_years
FROM {{_view_pages}}
WHERE page_style = 'basic'
