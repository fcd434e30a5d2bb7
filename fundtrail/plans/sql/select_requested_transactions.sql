SELECT request_id, txn_seq, award_id_fain, action_date,
       federal_action_obligation::DOUBLE AS federal_action_obligation,
       cfda_number, assistance_type_code, awarding_agency_name
FROM download_requests
JOIN award_transactions ON action_date BETWEEN start_date AND end_date
WHERE kind = 'transactions'
  AND (coalesce(len(agencies), 0) = 0 OR list_contains(agencies, awarding_agency_name))
  AND (coalesce(len(program_numbers), 0) = 0 OR list_contains(program_numbers, cfda_number))
  AND (coalesce(len(award_types), 0) = 0 OR list_contains(award_types, assistance_type_code))
