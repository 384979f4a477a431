-- Repeated log entries collapsed to their first logging.
SELECT run_id, kind, key, value, step, min(logged_at) AS logged_at FROM run_log GROUP BY run_id, kind, key, value, step
