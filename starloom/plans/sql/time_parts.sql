-- One row per distinct second among all booking times: floored epoch second and its calendar parts.
SELECT DISTINCT CAST(floor(epoch_us(booking_time) / 1000000.0) AS BIGINT) AS epoch,
       year(date_trunc('second', booking_time)) AS year, month(date_trunc('second', booking_time)) AS month,
       day(date_trunc('second', booking_time)) AS day, hour(date_trunc('second', booking_time)) AS hour,
       minute(date_trunc('second', booking_time)) AS minute, second(date_trunc('second', booking_time)) AS second
FROM reservation
