SELECT user_id, start_iso, end_iso, n_events, n_items FROM ({viewing_sessions}) AS s
