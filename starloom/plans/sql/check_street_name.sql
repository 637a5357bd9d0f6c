-- Street name whose last character is an ASCII digit, empty, or a NULL zip code.
SELECT v.snapshot, v.visitor_id, a.street_name AS observed
FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
WHERE coalesce(suffix(a.street_name, '0') OR suffix(a.street_name, '1') OR suffix(a.street_name, '2')
               OR suffix(a.street_name, '3') OR suffix(a.street_name, '4') OR suffix(a.street_name, '5')
               OR suffix(a.street_name, '6') OR suffix(a.street_name, '7') OR suffix(a.street_name, '8')
               OR suffix(a.street_name, '9')
               OR a.street_name = ''
               OR a.zipcode IS NULL, false)
