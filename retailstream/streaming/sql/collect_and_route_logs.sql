SELECT seq, strftime(arrived_at, '%Y-%m-%d') AS archive_date, route, body FROM $routed_logs
