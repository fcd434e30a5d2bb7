SELECT award_id_fain, recipient_name, recipient_city_name, recipient_state_code,
       obligated, outlayed, unspent_text AS unspent, outlay_percent, fiscal_years
FROM {{_listing}}
WHERE contains(row_text, 'farms llc') AND contains(row_text, '2023') AND contains(row_text, '$2')
