-- Audit counts of the two visitor loads: rows before, candidates inserted, their sum, candidates
-- dropped as unchanged, rows after, and batch visitors already in the dimension before the load.
WITH joined AS (
    SELECT v.snapshot, v.visitor_id, a.zipcode, a.housenumber, a.municipality, a.street_name
    FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
),
one AS (SELECT * FROM joined WHERE snapshot = 1),
two AS (SELECT * FROM joined WHERE snapshot = 2),
counts AS (
    SELECT (SELECT count(*) FROM one) AS n1, (SELECT count(*) FROM two) AS n2,
           (SELECT count(*) FROM two JOIN one USING (visitor_id)
            WHERE one.zipcode IS NOT DISTINCT FROM two.zipcode
              AND one.housenumber IS NOT DISTINCT FROM two.housenumber
              AND one.municipality IS NOT DISTINCT FROM two.municipality
              AND one.street_name IS NOT DISTINCT FROM two.street_name) AS unchanged,
           (SELECT count(*) FROM two WHERE visitor_id IN (SELECT visitor_id FROM one)) AS known
)
SELECT 1 AS snapshot, CAST(0 AS BIGINT) AS rows_before, CAST(n1 AS BIGINT) AS inserted,
       CAST(n1 AS BIGINT) AS after_insert, CAST(0 AS BIGINT) AS deleted, CAST(n1 AS BIGINT) AS final,
       CAST(0 AS BIGINT) AS updated
FROM counts
UNION ALL
SELECT 2, n1, n2, n1 + n2, unchanged, n1 + n2 - unchanged, known FROM counts
