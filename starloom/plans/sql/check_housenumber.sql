-- House number not digits plus optional ASCII letters, empty, starting with '0', or a NULL zip code.
SELECT v.snapshot, v.visitor_id, a.housenumber AS observed
FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
WHERE coalesce(NOT regexp_full_match(a.housenumber, '[0-9]+[a-zA-Z]*')
               OR a.housenumber = ''
               OR starts_with(a.housenumber, '0')
               OR a.zipcode IS NULL, false)
