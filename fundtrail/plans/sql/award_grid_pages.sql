SELECT view_id, position, award_id_fain, recipient_name, recipient_city_name, recipient_state_code,
       obligated, outlayed, unspent_text AS unspent, outlay_percent, fiscal_years
FROM {{_view_pages}}
WHERE page_style = 'grid'
