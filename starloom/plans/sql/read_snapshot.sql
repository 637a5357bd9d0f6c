-- Snapshot 2 visitor rows whose key is present and occurs once in the snapshot.
SELECT visitor_id, firstname, surname, email_address, birthdate, address_id
FROM visitor
WHERE snapshot = 2 AND visitor_id IN (
    SELECT visitor_id FROM visitor WHERE snapshot = 2 AND visitor_id IS NOT NULL
    GROUP BY visitor_id HAVING count(*) = 1)
