-- Booking seconds of snapshot 1, plus the seconds of snapshot 2 that snapshot 1 lacks.
WITH seconds AS (
    SELECT snapshot, CAST(floor(epoch_us(booking_time) / 1000000.0) AS BIGINT) AS epoch,
           date_trunc('second', booking_time) AS ts
    FROM reservation
),
target AS (SELECT DISTINCT epoch, ts FROM seconds WHERE snapshot = 1),
fresh AS (SELECT DISTINCT epoch, ts FROM seconds WHERE snapshot = 2 AND epoch NOT IN (SELECT epoch FROM target))
SELECT epoch, year(ts) AS year, month(ts) AS month, day(ts) AS day, hour(ts) AS hour, minute(ts) AS minute,
       second(ts) AS second
FROM (SELECT * FROM target UNION ALL SELECT * FROM fresh)
