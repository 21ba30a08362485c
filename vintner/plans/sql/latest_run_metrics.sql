-- uses: tracking
SELECT run_uuid, key, value, step, logged_at, n_logs FROM latest
