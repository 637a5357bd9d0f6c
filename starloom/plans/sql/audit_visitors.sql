-- Every violation of the four address rules, one row per visitor row and rule.
SELECT v.snapshot, v.visitor_id, 'zipcode' AS rule, CAST(a.zipcode AS VARCHAR) AS observed
FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
WHERE coalesce(a.zipcode IS NULL
               OR NOT regexp_full_match(CAST(a.zipcode AS VARCHAR), '[1-9][0-9]{3}')
               OR starts_with(a.housenumber, '0'), false)
UNION ALL
SELECT v.snapshot, v.visitor_id, 'housenumber' AS rule, a.housenumber AS observed
FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
WHERE coalesce(NOT regexp_full_match(a.housenumber, '[0-9]+[a-zA-Z]*')
               OR a.housenumber = ''
               OR starts_with(a.housenumber, '0')
               OR a.zipcode IS NULL, false)
UNION ALL
SELECT v.snapshot, v.visitor_id, 'municipality' AS rule, a.municipality AS observed
FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
WHERE coalesce(NOT regexp_matches(a.municipality, '^[A-Z]')
               OR a.municipality = ''
               OR a.zipcode IS NULL, false)
UNION ALL
SELECT v.snapshot, v.visitor_id, 'street_name' AS rule, a.street_name AS observed
FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
WHERE coalesce(suffix(a.street_name, '0') OR suffix(a.street_name, '1') OR suffix(a.street_name, '2')
               OR suffix(a.street_name, '3') OR suffix(a.street_name, '4') OR suffix(a.street_name, '5')
               OR suffix(a.street_name, '6') OR suffix(a.street_name, '7') OR suffix(a.street_name, '8')
               OR suffix(a.street_name, '9')
               OR a.street_name = ''
               OR a.zipcode IS NULL, false)
