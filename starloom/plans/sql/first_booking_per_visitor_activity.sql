-- Earliest snapshot 2 booking per visitor and activity; ties by visit start, then attendees (NULL last).
SELECT visitor_id, activity_id, booking_time, booking_period_start, attendees
FROM (
    SELECT *, row_number() OVER (PARTITION BY visitor_id, activity_id
                                 ORDER BY booking_time, booking_period_start, attendees NULLS LAST) AS rn
    FROM reservation WHERE snapshot = 2
)
WHERE rn = 1
