-- Versions of the first visitor load with personal fields overwritten by the snapshot 2 batch,
-- NULLs included; visitors outside the batch keep their values.
WITH joined AS (
    SELECT v.snapshot, v.visitor_id, v.firstname, v.surname, v.email_address, v.birthdate
    FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
),
one AS (SELECT * FROM joined WHERE snapshot = 1),
two AS (SELECT * FROM joined WHERE snapshot = 2)
SELECT one.visitor_id, TIMESTAMP '2024-02-01 00:00:00' AS validity_start,
       CASE WHEN two.visitor_id IS NULL THEN one.firstname ELSE two.firstname END AS firstname,
       CASE WHEN two.visitor_id IS NULL THEN one.surname ELSE two.surname END AS surname,
       CASE WHEN two.visitor_id IS NULL THEN one.email_address ELSE two.email_address END AS email_address,
       CASE WHEN two.visitor_id IS NULL THEN one.birthdate ELSE two.birthdate END AS birthdate
FROM one LEFT JOIN two ON two.visitor_id = one.visitor_id
