SELECT batch_start,
       (row_number() OVER (PARTITION BY batch_start ORDER BY loss_cents DESC, terminal_id))::INT AS loss_rank,
       terminal_id, frauds, victims, loss_cents
FROM (
    SELECT batch_start, terminal_id, count(*) AS frauds, count(DISTINCT customer_id) AS victims,
           sum(round_even(tx_amount * 100, 0)::BIGINT)::BIGINT AS loss_cents
    FROM (${distinct_transactions})
    WHERE tx_fraud = 1 AND terminal_id IS NOT NULL AND isfinite(tx_amount)
    GROUP BY ALL
)
QUALIFY loss_rank <= 10
