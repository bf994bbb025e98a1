-- The facts after all updates.
-- uses: report_states
SELECT * EXCLUDE (changed_at, delivered_on, change_kind, step)
FROM report_states
QUALIFY step = max(step) OVER (PARTITION BY crime_key) AND change_kind IS DISTINCT FROM 'withdraw'
