-- Kept versions closed at the next kept start of the same visitor; the last stays open.
WITH candidates AS (
    SELECT v.visitor_id,
           CASE v.snapshot WHEN 1 THEN TIMESTAMP '2024-02-01 00:00:00' ELSE TIMESTAMP '2024-03-01 00:00:00' END
               AS validity_start,
           a.zipcode AS address_zipcode, a.housenumber AS address_housenumber,
           a.municipality AS address_municipality, a.street_name AS address_street_name
    FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
),
compared AS (
    SELECT *,
           lag(validity_start) OVER w IS NOT NULL
           AND lag(address_zipcode) OVER w IS NOT DISTINCT FROM address_zipcode
           AND lag(address_housenumber) OVER w IS NOT DISTINCT FROM address_housenumber
           AND lag(address_municipality) OVER w IS NOT DISTINCT FROM address_municipality
           AND lag(address_street_name) OVER w IS NOT DISTINCT FROM address_street_name AS unchanged
    FROM candidates
    WINDOW w AS (PARTITION BY visitor_id ORDER BY validity_start)
),
kept AS (SELECT visitor_id, validity_start FROM compared WHERE NOT unchanged)
SELECT visitor_id, validity_start,
       lead(validity_start) OVER (PARTITION BY visitor_id ORDER BY validity_start) AS validity_end
FROM kept
