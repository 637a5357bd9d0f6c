-- Activities with all five satellites and their address, values as stored.
SELECT ac.snapshot, ac.activity_id, ac.activity_type, ad.zipcode,
       au.hearing_impaired, au.deaf, vi.blind, vi.visually_impaired, me.mental_disability, me.autism,
       al.food_allergy, al.allergy, mo.motoric_accessibility
FROM activity ac
JOIN auditive_disability_information au ON au.activity_id = ac.activity_id AND au.snapshot = ac.snapshot
JOIN visual_disability_information vi ON vi.activity_id = ac.activity_id AND vi.snapshot = ac.snapshot
JOIN mental_disability_information me ON me.activity_id = ac.activity_id AND me.snapshot = ac.snapshot
JOIN allergy_information al ON al.activity_id = ac.activity_id AND al.snapshot = ac.snapshot
JOIN accessibility_information mo ON mo.activity_id = ac.activity_id AND mo.snapshot = ac.snapshot
JOIN address ad ON ad.address_id = ac.address_id AND ad.snapshot = ac.snapshot
