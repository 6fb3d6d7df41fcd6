SELECT date_trunc('hour', changed_at) AS commit_hour,
       count(*) FILTER (NOT is_update AND change_action <> 'DELETE') AS inserts,
       count(*) FILTER (is_update AND change_action <> 'DELETE') AS updates,
       count(*) FILTER (NOT is_update AND change_action = 'DELETE') AS deletes,
       max(change_id) AS last_change_id
FROM order_changes
GROUP BY ALL
