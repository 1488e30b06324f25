SELECT gap_minutes FROM ({event_gaps}) AS g
