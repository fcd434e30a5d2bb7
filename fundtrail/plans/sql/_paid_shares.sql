-- The rows of payout_pace_model without their prediction.
SELECT award_id_fain, funded_on,
       day(funded_on) % 5 = 0 AS held_out,
       least(greatest(last_outlay / net, 0), 1) AS paid_share
FROM {{_award_totals}}
WHERE net > 0
  AND funded_on IS NOT NULL
  AND award_id_fain IN (SELECT award_id_fain FROM {{_ledger}} WHERE outlay IS NOT NULL)
