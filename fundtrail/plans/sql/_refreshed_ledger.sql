-- The ledger with every year that was downloaded again replaced by its newest download.
SELECT *, 'kept' AS origin
FROM award_transactions
WHERE fiscal_year NOT IN (SELECT fiscal_year FROM refetched_transactions)
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at), 'refetched' AS origin
FROM refetched_transactions
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY fiscal_year)
