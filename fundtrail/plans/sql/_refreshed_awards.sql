WITH refreshed AS {{_refreshed_ledger}},
     award_transactions AS (FROM refreshed)
SELECT * FROM {{_funded_awards}}
