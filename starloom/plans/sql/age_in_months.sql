-- Whole calendar months from birth (midnight) to each distinct booking of snapshot 2: a month counts
-- once its day is reached. month_part is that number modulo 12.
WITH bookings AS (
    SELECT DISTINCT r.visitor_id, r.booking_time, v.birthdate
    FROM reservation r JOIN visitor v ON v.visitor_id = r.visitor_id AND v.snapshot = 2
    WHERE r.snapshot = 2 AND v.birthdate IS NOT NULL
),
months AS (
    SELECT visitor_id, booking_time,
           CAST((year(booking_time) * 12 + month(booking_time)) - (year(birthdate) * 12 + month(birthdate))
                - CASE WHEN day(booking_time) < day(birthdate) THEN 1 ELSE 0 END AS INTEGER) AS total_months
    FROM bookings
)
SELECT visitor_id, booking_time, total_months, CAST(total_months % 12 AS INTEGER) AS month_part FROM months
