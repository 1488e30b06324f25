SELECT count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(DISTINCT content_id) AS n_items,
       strftime(min(shifted_ts), '%Y-%m-%dT%H:%M:%S') AS first_iso,
       strftime(max(shifted_ts), '%Y-%m-%dT%H:%M:%S') AS last_iso
FROM ({parsed_events}) AS e
