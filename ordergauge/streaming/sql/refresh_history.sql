-- uses: version_rows
WITH booked AS (
    SELECT change_id,
           changed_at::DATE + (changed_at::TIME > TIME '06:00')::INTEGER + TIME '06:00' AS run
    FROM order_changes
), runs AS (
    SELECT unnest(generate_series(min(run), max(run), INTERVAL 1 DAY)) AS run FROM booked
)
SELECT run AS scheduled_time,
       if(count(change_id) = 0, 'SKIPPED', 'SUCCEEDED') AS state,
       count(DISTINCT change_id) AS changes_read,
       count(origin) AS rows_appended
FROM runs
LEFT JOIN booked USING (run)
LEFT JOIN version_rows USING (change_id)
GROUP BY run
ORDER BY run DESC
LIMIT 10
