WITH orders AS (SELECT * FROM $silver_upsert), moves AS (
    SELECT event_timestamp, if(is_failed, 0, total_amount) AS paid, NULL::BOOLEAN AS matched, 0::DOUBLE AS amount
    FROM orders
    UNION ALL
    SELECT event_timestamp, 0, order_id IN (SELECT order_id FROM orders WHERE NOT is_failed), total_amount
    FROM $clean_events
    WHERE event_type = 'refund_issued' AND order_id IS NOT NULL AND isfinite(total_amount)
)
SELECT timezone('UTC', event_timestamp)::DATE AS event_date,
    round(sum(paid), 4) AS gross_revenue,
    count(*) FILTER (matched) AS refunds,
    round(sum(if(matched, amount, 0)), 4) AS refunded_amount,
    count(*) FILTER (NOT matched) AS unmatched_refunds,
    gross_revenue - refunded_amount AS net_revenue
FROM moves
GROUP BY 1
