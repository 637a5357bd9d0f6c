-- Zip code missing or not four digits starting 1-9, or a house number starting with '0'.
SELECT v.snapshot, v.visitor_id, CAST(a.zipcode AS VARCHAR) AS observed
FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
WHERE coalesce(a.zipcode IS NULL
               OR NOT regexp_full_match(CAST(a.zipcode AS VARCHAR), '[1-9][0-9]{3}')
               OR starts_with(a.housenumber, '0'), false)
