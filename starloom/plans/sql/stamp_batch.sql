-- Each snapshot's joined visitors under warehouse names, stamped with the snapshot's load time.
SELECT v.visitor_id,
       CASE v.snapshot WHEN 1 THEN TIMESTAMP '2024-02-01 00:00:00' ELSE TIMESTAMP '2024-03-01 00:00:00' END
           AS validity_start,
       v.firstname, v.surname, v.email_address, v.birthdate,
       a.zipcode AS address_zipcode, a.housenumber AS address_housenumber,
       a.municipality AS address_municipality, a.street_name AS address_street_name
FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
