-- The nine indicators of activities that have all five satellites, as booleans.
SELECT ac.snapshot, ac.activity_id,
       coalesce(au.hearing_impaired <> 0, false) AS hearing_impaired,
       coalesce(au.deaf <> 0, false) AS deaf,
       coalesce(vi.blind <> 0, false) AS blind,
       coalesce(vi.visually_impaired <> 0, false) AS visually_impaired,
       coalesce(me.mental_disability <> 0, false) AS mental_disability,
       coalesce(me.autism <> 0, false) AS autism,
       coalesce(al.food_allergy <> 0, false) AS food_allergy,
       coalesce(al.allergy <> 0, false) AS allergy,
       coalesce(mo.motoric_accessibility <> 0, false) AS motoric_accessibility
FROM activity ac
JOIN auditive_disability_information au ON au.activity_id = ac.activity_id AND au.snapshot = ac.snapshot
JOIN visual_disability_information vi ON vi.activity_id = ac.activity_id AND vi.snapshot = ac.snapshot
JOIN mental_disability_information me ON me.activity_id = ac.activity_id AND me.snapshot = ac.snapshot
JOIN allergy_information al ON al.activity_id = ac.activity_id AND al.snapshot = ac.snapshot
JOIN accessibility_information mo ON mo.activity_id = ac.activity_id AND mo.snapshot = ac.snapshot
