SELECT DISTINCT award_id_fain FROM award_transactions WHERE federal_action_obligation < 0
