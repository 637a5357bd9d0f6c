-- A town known to the lookup (lower-cased, untrimmed) whose zip code is not one of that town's.
SELECT v.snapshot, v.visitor_id, CAST(a.zipcode AS VARCHAR) || ' ' || a.municipality AS observed
FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
WHERE a.zipcode IS NOT NULL AND a.municipality IS NOT NULL
  AND EXISTS (SELECT 1 FROM belgium_zip_code z WHERE lower(z.city) = lower(a.municipality))
  AND NOT EXISTS (SELECT 1 FROM belgium_zip_code z
                  WHERE lower(z.city) = lower(a.municipality) AND z.zipcode = a.zipcode)
