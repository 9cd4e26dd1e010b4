WITH spellings AS (
    SELECT category, count(*) AS events, coalesce(round(sum(total_amount) FILTER (NOT is_failed), 4), 0) AS revenue
    FROM $stored_events
    WHERE category IS NOT NULL
    GROUP BY category
)
SELECT category,
    first(category) OVER (PARTITION BY nfc_normalize(lower(trim(category))) ORDER BY events DESC, category) AS usual,
    category != usual AS is_stray, events, revenue
FROM spellings
