SELECT event_id, order_id, quantity, price, total_amount,
    if(isfinite(price), coalesce(round(quantity * TRY_CAST(price::VARCHAR AS DECIMAL(27, 17)), 2)::VARCHAR::DOUBLE,
        round(quantity * price, 2)), NULL) AS expected_amount,
    CASE
        WHEN expected_amount IS NULL OR NOT isfinite(total_amount) THEN 'unverifiable'
        WHEN quantity <= 0 OR price <= 0 OR total_amount <= 0 THEN 'not_positive'
        WHEN round(total_amount, 2) > expected_amount THEN 'overcharged'
        WHEN round(total_amount, 2) < expected_amount THEN 'undercharged'
    END AS issue
FROM order_events
WHERE issue IS NOT NULL
