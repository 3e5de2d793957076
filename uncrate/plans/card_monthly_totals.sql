WITH typed AS (
    SELECT
        CASE WHEN regexp_full_match(trim(card_id, ' '), '[0-9]+')
             THEN TRY_CAST(trim(card_id, ' ') AS INTEGER) END AS card,
        CASE WHEN regexp_full_match(trim(transaction_amount, ' '), '[0-9]+([.][0-9])?')
             THEN TRY_CAST(trim(transaction_amount, ' ') AS DECIMAL(6, 1)) END AS amount,
        CASE WHEN regexp_full_match(trim(transaction_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(trim(transaction_date, ' ') AS DATE) END AS paid_on,
        translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS outcome
    FROM (SELECT DISTINCT * FROM card_transactions)
)
SELECT card AS card_id,
       CAST(date_trunc('month', paid_on) AS DATE) AS month_start,
       count(*) FILTER (outcome = 'approved') AS n_approved,
       count(*) FILTER (outcome = 'declined') AS n_declined,
       CAST(coalesce(sum(amount) FILTER (outcome = 'approved'), 0) AS DECIMAL(20, 1)) AS approved_amount
FROM typed
WHERE card BETWEEN 1 AND 2000
  AND amount BETWEEN 0.1 AND 10000.0
  AND paid_on >= DATE '0001-01-01'
  AND outcome IN ('approved', 'declined')
GROUP BY ALL
