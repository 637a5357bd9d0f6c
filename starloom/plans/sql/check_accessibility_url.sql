-- URL not URL-shaped or containing white space, unless URL and label are both empty.
SELECT ac.snapshot, ac.activity_id, ac.accessibility_info_url AS observed
FROM activity ac
JOIN auditive_disability_information au ON au.activity_id = ac.activity_id AND au.snapshot = ac.snapshot
JOIN visual_disability_information vi ON vi.activity_id = ac.activity_id AND vi.snapshot = ac.snapshot
JOIN mental_disability_information me ON me.activity_id = ac.activity_id AND me.snapshot = ac.snapshot
JOIN allergy_information al ON al.activity_id = ac.activity_id AND al.snapshot = ac.snapshot
JOIN accessibility_information mo ON mo.activity_id = ac.activity_id AND mo.snapshot = ac.snapshot
WHERE ac.accessibility_info_url IS NOT NULL
  AND (NOT (regexp_matches(replace(ac.accessibility_info_url, '://www', ' '), '(?s)https?://[A-Za-z0-9]+(-+[A-Za-z0-9]+)*.\S{2,}')
            OR regexp_matches(ac.accessibility_info_url, '(?s)www.[A-Za-z0-9]+(-+[A-Za-z0-9]+)*.\S{2,}'))
       OR regexp_matches(ac.accessibility_info_url, '\s'))
  AND NOT (ac.accessibility_info_url = '' AND coalesce(ac.accessibility_label, '') = '')
