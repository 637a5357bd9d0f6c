-- Every opening with its end, length in minutes and floored epoch seconds of both ends.
SELECT snapshot, activity_id, start_time, start_time + to_seconds(duration_seconds) AS end_time,
       duration_seconds / 60.0 AS duration_in_minutes,
       CAST(floor(epoch_us(start_time) / 1000000.0) AS BIGINT) AS start_time_id,
       CAST(floor(epoch_us(start_time + to_seconds(duration_seconds)) / 1000000.0) AS BIGINT) AS end_time_id
FROM activity_opening_hours
