-- Joined visitors numbered 1..N per snapshot by birthdate, e-mail by code point (NULLs last), then id.
SELECT v.snapshot, v.visitor_id,
       row_number() OVER (PARTITION BY v.snapshot
                          ORDER BY v.birthdate ASC NULLS LAST, v.email_address ASC NULLS LAST,
                                   v.visitor_id) AS position
FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
