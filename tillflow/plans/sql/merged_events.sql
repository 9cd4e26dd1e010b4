-- The rows of all three silver tables after bronze is merged into them.
WITH stored AS $stored_events, derived AS $derived_events
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN derived USING (table_name, event_id)
UNION ALL BY NAME
SELECT *, 'updated' AS merge_action FROM derived SEMI JOIN stored USING (table_name, event_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS merge_action FROM derived ANTI JOIN stored USING (table_name, event_id)
