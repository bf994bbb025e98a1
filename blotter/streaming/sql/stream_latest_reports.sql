-- Each report's last update.
-- uses: stream_ingest_updates
SELECT * EXCLUDE (update_id, changed_at, delivered_on, change_kind), update_id, changed_at,
    change_kind = 'withdraw' AS withdrawn
FROM stream_ingest_updates
QUALIFY row_number() OVER (PARTITION BY crime_key ORDER BY changed_at DESC, update_id DESC) = 1
