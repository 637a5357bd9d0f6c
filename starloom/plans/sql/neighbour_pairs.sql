-- Pairs of positions i < j with j - i < 8 within a snapshot.
WITH positioned AS (
    SELECT v.snapshot, v.visitor_id,
           row_number() OVER (PARTITION BY v.snapshot
                              ORDER BY v.birthdate ASC NULLS LAST, v.email_address ASC NULLS LAST,
                                       v.visitor_id) AS position
    FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
)
SELECT p1.snapshot, p1.visitor_id AS visitor_id_1, p2.visitor_id AS visitor_id_2,
       p1.position AS position_1, p2.position AS position_2
FROM positioned p1
JOIN positioned p2 ON p2.snapshot = p1.snapshot AND p2.position > p1.position AND p2.position < p1.position + 8
