-- Every visitor version with its surrogate key: the largest key stored before its load plus the
-- visitor_id's offset from the smallest visitor_id of the batch, plus one.
WITH joined AS (
    SELECT v.snapshot, v.visitor_id, v.firstname, v.surname, v.email_address, v.birthdate,
           a.zipcode AS address_zipcode, a.housenumber AS address_housenumber,
           a.municipality AS address_municipality, a.street_name AS address_street_name,
           CASE v.snapshot WHEN 1 THEN TIMESTAMP '2024-02-01 00:00:00' ELSE TIMESTAMP '2024-03-01 00:00:00' END
               AS validity_start
    FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
),
compared AS (
    SELECT *,
           lag(validity_start) OVER w IS NOT NULL
           AND lag(address_zipcode) OVER w IS NOT DISTINCT FROM address_zipcode
           AND lag(address_housenumber) OVER w IS NOT DISTINCT FROM address_housenumber
           AND lag(address_municipality) OVER w IS NOT DISTINCT FROM address_municipality
           AND lag(address_street_name) OVER w IS NOT DISTINCT FROM address_street_name AS unchanged
    FROM joined
    WINDOW w AS (PARTITION BY visitor_id ORDER BY validity_start)
),
bounds AS (
    SELECT min(visitor_id) FILTER (WHERE snapshot = 1) AS lo1, max(visitor_id) FILTER (WHERE snapshot = 1) AS hi1,
           min(visitor_id) FILTER (WHERE snapshot = 2) AS lo2
    FROM joined
),
latest AS (
    SELECT visitor_id, arg_max_null(firstname, snapshot) AS firstname, arg_max_null(surname, snapshot) AS surname,
           arg_max_null(email_address, snapshot) AS email_address, arg_max_null(birthdate, snapshot) AS birthdate
    FROM joined GROUP BY visitor_id
),
kept AS (SELECT * FROM compared WHERE NOT unchanged),
dim AS (
    SELECT CAST(CASE k.snapshot WHEN 1 THEN k.visitor_id - b.lo1 + 1
                     ELSE k.visitor_id - b.lo2 + (b.hi1 - b.lo1 + 1) + 1 END AS BIGINT) AS visitor_sk,
           k.visitor_id, k.validity_start,
           lead(k.validity_start) OVER (PARTITION BY k.visitor_id ORDER BY k.validity_start) AS validity_end,
           l.firstname, l.surname, l.email_address,
           CAST(floor(epoch_us(CAST(l.birthdate AS TIMESTAMP)) / 1000000.0) AS BIGINT) AS birthdate_time_id,
           k.address_zipcode, k.address_housenumber, k.address_municipality, k.address_street_name
    FROM kept k JOIN latest l ON l.visitor_id = k.visitor_id CROSS JOIN bounds b
)
SELECT visitor_id, validity_start, visitor_sk FROM dim
