-- allergy set while allergy_details is NULL or exactly ''.
SELECT ac.snapshot, ac.activity_id, al.allergy_details AS observed
FROM activity ac
JOIN auditive_disability_information au ON au.activity_id = ac.activity_id AND au.snapshot = ac.snapshot
JOIN visual_disability_information vi ON vi.activity_id = ac.activity_id AND vi.snapshot = ac.snapshot
JOIN mental_disability_information me ON me.activity_id = ac.activity_id AND me.snapshot = ac.snapshot
JOIN allergy_information al ON al.activity_id = ac.activity_id AND al.snapshot = ac.snapshot
JOIN accessibility_information mo ON mo.activity_id = ac.activity_id AND mo.snapshot = ac.snapshot
WHERE coalesce(al.allergy <> 0, false) AND (al.allergy_details IS NULL OR al.allergy_details = '')
