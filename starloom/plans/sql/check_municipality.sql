-- Municipality not starting with an ASCII capital, empty, or a NULL zip code.
SELECT v.snapshot, v.visitor_id, a.municipality AS observed
FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
WHERE coalesce(NOT regexp_matches(a.municipality, '^[A-Z]')
               OR a.municipality = ''
               OR a.zipcode IS NULL, false)
