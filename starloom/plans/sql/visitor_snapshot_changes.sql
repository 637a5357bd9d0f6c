-- Each visitor with an address in either snapshot: arrived, left, changed or unchanged.
WITH joined AS (
    SELECT v.snapshot, v.visitor_id, v.firstname, v.surname, v.email_address, v.birthdate, v.address_id,
           a.zipcode, a.housenumber, a.municipality, a.street_name
    FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
),
one AS (SELECT * FROM joined WHERE snapshot = 1),
two AS (SELECT * FROM joined WHERE snapshot = 2)
SELECT coalesce(one.visitor_id, two.visitor_id) AS visitor_id,
       CASE WHEN one.visitor_id IS NULL THEN 'arrived'
            WHEN two.visitor_id IS NULL THEN 'left'
            WHEN one.firstname IS NOT DISTINCT FROM two.firstname
             AND one.surname IS NOT DISTINCT FROM two.surname
             AND one.email_address IS NOT DISTINCT FROM two.email_address
             AND one.birthdate IS NOT DISTINCT FROM two.birthdate
             AND one.address_id IS NOT DISTINCT FROM two.address_id
             AND one.zipcode IS NOT DISTINCT FROM two.zipcode
             AND one.housenumber IS NOT DISTINCT FROM two.housenumber
             AND one.municipality IS NOT DISTINCT FROM two.municipality
             AND one.street_name IS NOT DISTINCT FROM two.street_name THEN 'unchanged'
            ELSE 'changed' END AS change
FROM one FULL JOIN two ON one.visitor_id = two.visitor_id
