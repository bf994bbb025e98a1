-- Monthly moves between statuses, where 0 stands for a withdrawal.
-- uses: usable_updates
WITH steps AS (
    SELECT changed_at, coalesce(status, 0)::SMALLINT AS to_status,
        lag(to_status) OVER history AS from_status,
        (epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER history) / 3.6e9 AS hours
    FROM usable_updates
    WINDOW history AS (PARTITION BY crime_key ORDER BY changed_at, update_id)
)
SELECT date_trunc('month', changed_at)::DATE AS month_start, from_status, to_status,
    count(*) AS transitions, avg(hours) AS mean_hours
FROM steps
WHERE from_status <> to_status
GROUP BY ALL
