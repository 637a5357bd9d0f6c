-- Visitors joined to their address within the snapshot.
SELECT v.snapshot, v.visitor_id, v.firstname, v.surname, v.email_address, v.birthdate,
       a.zipcode, a.housenumber, a.municipality, a.street_name
FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
