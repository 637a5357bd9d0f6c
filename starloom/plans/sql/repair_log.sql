-- One row per activity, snapshot and implication rule whose antecedent is set and consequent is not.
WITH flags AS (
    SELECT ac.snapshot, ac.activity_id,
           coalesce(au.deaf <> 0, false) AS deaf, coalesce(au.hearing_impaired <> 0, false) AS hearing,
           coalesce(vi.blind <> 0, false) AS blind, coalesce(vi.visually_impaired <> 0, false) AS visual,
           coalesce(me.autism <> 0, false) AS autism, coalesce(me.mental_disability <> 0, false) AS mental,
           coalesce(al.food_allergy <> 0, false) AS food, coalesce(al.allergy <> 0, false) AS allergy
    FROM activity ac
    JOIN auditive_disability_information au ON au.activity_id = ac.activity_id AND au.snapshot = ac.snapshot
    JOIN visual_disability_information vi ON vi.activity_id = ac.activity_id AND vi.snapshot = ac.snapshot
    JOIN mental_disability_information me ON me.activity_id = ac.activity_id AND me.snapshot = ac.snapshot
    JOIN allergy_information al ON al.activity_id = ac.activity_id AND al.snapshot = ac.snapshot
    JOIN accessibility_information mo ON mo.activity_id = ac.activity_id AND mo.snapshot = ac.snapshot
)
SELECT snapshot, activity_id, 'deaf_implies_hearing' AS rule FROM flags WHERE deaf AND NOT hearing
UNION ALL SELECT snapshot, activity_id, 'blind_implies_visual' FROM flags WHERE blind AND NOT visual
UNION ALL SELECT snapshot, activity_id, 'autism_implies_mental' FROM flags WHERE autism AND NOT mental
UNION ALL SELECT snapshot, activity_id, 'food_implies_allergy' FROM flags WHERE food AND NOT allergy
