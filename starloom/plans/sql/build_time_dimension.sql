-- Distinct seconds of the five time roles: birthdates of visitors with an address, booking times,
-- visit starts, opening starts and opening ends.
WITH instants AS (
    SELECT CAST(v.birthdate AS TIMESTAMP) AS ts
    FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
    UNION ALL SELECT booking_time FROM reservation
    UNION ALL SELECT booking_period_start FROM reservation
    UNION ALL SELECT start_time FROM activity_opening_hours
    UNION ALL SELECT start_time + to_seconds(duration_seconds) FROM activity_opening_hours
),
seconds AS (
    SELECT DISTINCT CAST(floor(epoch_us(ts) / 1000000.0) AS BIGINT) AS epoch, date_trunc('second', ts) AS ts
    FROM instants WHERE ts IS NOT NULL
)
SELECT epoch, year(ts) AS year, month(ts) AS month, day(ts) AS day, hour(ts) AS hour, minute(ts) AS minute,
       second(ts) AS second
FROM seconds
