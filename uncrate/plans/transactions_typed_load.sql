WITH typed AS (
    SELECT
        transaction_id,
        nullif(trim(merchant, ' '), '') AS merchant,
        CASE WHEN regexp_full_match(trim(card_id, ' '), '[0-9]+')
             THEN TRY_CAST(trim(card_id, ' ') AS INTEGER) END AS card,
        CASE WHEN regexp_full_match(trim(transaction_amount, ' '), '[0-9]+([.][0-9])?')
             THEN TRY_CAST(trim(transaction_amount, ' ') AS DECIMAL(6, 1)) END AS amount,
        CASE WHEN regexp_full_match(trim(transaction_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(trim(transaction_date, ' ') AS DATE) END AS paid_on,
        translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS outcome
    FROM card_transactions
), checked AS (
    SELECT transaction_id,
           CASE WHEN card BETWEEN 1 AND 2000 THEN card END AS card_id,
           CASE WHEN amount BETWEEN 0.1 AND 10000.0 THEN amount END AS transaction_amount,
           CASE WHEN paid_on BETWEEN DATE '2000-01-01' AND DATE '2025-01-01' THEN paid_on END AS transaction_date,
           merchant,
           CASE WHEN outcome IN ('approved', 'declined') THEN outcome END AS status
    FROM typed
)
SELECT *,
       concat_ws(',',
           CASE WHEN card_id IS NULL THEN 'card_id' END,
           CASE WHEN transaction_amount IS NULL THEN 'transaction_amount' END,
           CASE WHEN transaction_date IS NULL THEN 'transaction_date' END,
           CASE WHEN merchant IS NULL THEN 'merchant' END,
           CASE WHEN status IS NULL THEN 'status' END) AS problems
FROM checked
