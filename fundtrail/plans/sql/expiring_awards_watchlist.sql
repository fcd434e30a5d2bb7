SELECT recipient_state_code,
       row_number() OVER (PARTITION BY recipient_state_code ORDER BY net - last_outlay DESC, award_id_fain) AS position,
       award_id_fain, recipient_name, end_date,
       (net - last_outlay)::DOUBLE AS unspent
FROM {{_funded_awards}}
WHERE recipient_state_code IS NOT NULL AND net > last_outlay AND year(end_date) = 2026
QUALIFY position <= 10
