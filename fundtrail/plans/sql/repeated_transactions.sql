SELECT first_txn_seq, fiscal_year::BIGINT AS fiscal_year, award_id_fain, action_date,
       federal_action_obligation::DOUBLE AS federal_action_obligation, copies,
       ((copies - 1) * coalesce(federal_action_obligation, 0)::DECIMAL(30, 2))::DOUBLE AS excess_amount
FROM (
    SELECT * EXCLUDE (txn_seq), min(txn_seq) AS first_txn_seq, count(*) AS copies
    FROM award_transactions
    GROUP BY ALL
)
WHERE copies > 1
