-- The newest version of every visitor and activity after loading both snapshots.
WITH joined AS (
    SELECT ac.snapshot, ac.activity_id,
           CASE ac.snapshot WHEN 1 THEN TIMESTAMP '2024-02-01 00:00:00' ELSE TIMESTAMP '2024-03-01 00:00:00' END
               AS validity_start,
           ac.activity_name,
           ac.description,
           ac.operational AS is_operational,
           ac.tourist_region,
           ac.activity_type,
           ac.accessibility_label,
           ac.last_modified,
           coalesce(ac.website <> '', false) AS has_website,
           coalesce(ac.phonenumber <> '', false) AS has_phonenumber,
           coalesce(ac.accessibility_info_url <> '', false) AS has_accessibility_info_url,
           coalesce(ac.email_address <> '', false) AS has_email_address,
           coalesce(au.hearing_impaired <> 0, false) AS hearing_impaired,
           coalesce(au.deaf <> 0, false) AS deaf,
           coalesce(vi.blind <> 0, false) AS blind,
           coalesce(vi.visually_impaired <> 0, false) AS visually_impaired,
           coalesce(me.mental_disability <> 0, false) AS mental_disability,
           coalesce(me.autism <> 0, false) AS autism,
           coalesce(al.food_allergy <> 0, false) AS food_allergy,
           coalesce(al.allergy <> 0, false) AS allergy,
           coalesce(mo.motoric_accessibility <> 0, false) AS motoric_accessibility,
           au.hearing_impaired_details,
           au.deaf_details,
           vi.blind_details,
           vi.visually_impaired_details,
           me.mental_disability_details,
           me.autism_details,
           al.allergy_details,
           ad.zipcode AS address_zipcode,
           ad.housenumber AS address_housenumber,
           ad.municipality AS address_municipality,
           ad.street_name AS address_street_name
    FROM activity ac
    JOIN auditive_disability_information au ON au.activity_id = ac.activity_id AND au.snapshot = ac.snapshot
    JOIN visual_disability_information vi ON vi.activity_id = ac.activity_id AND vi.snapshot = ac.snapshot
    JOIN mental_disability_information me ON me.activity_id = ac.activity_id AND me.snapshot = ac.snapshot
    JOIN allergy_information al ON al.activity_id = ac.activity_id AND al.snapshot = ac.snapshot
    JOIN accessibility_information mo ON mo.activity_id = ac.activity_id AND mo.snapshot = ac.snapshot
    JOIN address ad ON ad.address_id = ac.address_id AND ad.snapshot = ac.snapshot
),
compared AS (
    SELECT *,
           lag(validity_start) OVER w IS NOT NULL
           AND lag(activity_name) OVER w IS NOT DISTINCT FROM activity_name
           AND lag(description) OVER w IS NOT DISTINCT FROM description
           AND lag(is_operational) OVER w IS NOT DISTINCT FROM is_operational
           AND lag(tourist_region) OVER w IS NOT DISTINCT FROM tourist_region
           AND lag(activity_type) OVER w IS NOT DISTINCT FROM activity_type
           AND lag(accessibility_label) OVER w IS NOT DISTINCT FROM accessibility_label
           AND lag(last_modified) OVER w IS NOT DISTINCT FROM last_modified
           AND lag(has_website) OVER w IS NOT DISTINCT FROM has_website
           AND lag(has_phonenumber) OVER w IS NOT DISTINCT FROM has_phonenumber
           AND lag(has_accessibility_info_url) OVER w IS NOT DISTINCT FROM has_accessibility_info_url
           AND lag(has_email_address) OVER w IS NOT DISTINCT FROM has_email_address
           AND lag(hearing_impaired) OVER w IS NOT DISTINCT FROM hearing_impaired
           AND lag(deaf) OVER w IS NOT DISTINCT FROM deaf
           AND lag(blind) OVER w IS NOT DISTINCT FROM blind
           AND lag(visually_impaired) OVER w IS NOT DISTINCT FROM visually_impaired
           AND lag(mental_disability) OVER w IS NOT DISTINCT FROM mental_disability
           AND lag(autism) OVER w IS NOT DISTINCT FROM autism
           AND lag(food_allergy) OVER w IS NOT DISTINCT FROM food_allergy
           AND lag(allergy) OVER w IS NOT DISTINCT FROM allergy
           AND lag(motoric_accessibility) OVER w IS NOT DISTINCT FROM motoric_accessibility
           AND lag(hearing_impaired_details) OVER w IS NOT DISTINCT FROM hearing_impaired_details
           AND lag(deaf_details) OVER w IS NOT DISTINCT FROM deaf_details
           AND lag(blind_details) OVER w IS NOT DISTINCT FROM blind_details
           AND lag(visually_impaired_details) OVER w IS NOT DISTINCT FROM visually_impaired_details
           AND lag(mental_disability_details) OVER w IS NOT DISTINCT FROM mental_disability_details
           AND lag(autism_details) OVER w IS NOT DISTINCT FROM autism_details
           AND lag(allergy_details) OVER w IS NOT DISTINCT FROM allergy_details
           AND lag(address_zipcode) OVER w IS NOT DISTINCT FROM address_zipcode
           AND lag(address_housenumber) OVER w IS NOT DISTINCT FROM address_housenumber
           AND lag(address_municipality) OVER w IS NOT DISTINCT FROM address_municipality
           AND lag(address_street_name) OVER w IS NOT DISTINCT FROM address_street_name AS unchanged
    FROM joined
    WINDOW w AS (PARTITION BY activity_id ORDER BY validity_start)
),
bounds AS (
    SELECT min(activity_id) FILTER (WHERE snapshot = 1) AS lo1, max(activity_id) FILTER (WHERE snapshot = 1) AS hi1,
           min(activity_id) FILTER (WHERE snapshot = 2) AS lo2
    FROM joined
),
kept AS (SELECT * FROM compared WHERE NOT unchanged),
dim AS (
    SELECT CAST(CASE k.snapshot WHEN 1 THEN k.activity_id - b.lo1 + 1
                     ELSE k.activity_id - b.lo2 + (b.hi1 - b.lo1 + 1) + 1 END AS BIGINT) AS activity_sk,
           k.activity_id, k.validity_start,
           lead(k.validity_start) OVER (PARTITION BY k.activity_id ORDER BY k.validity_start) AS validity_end,
           k.activity_name, k.description, k.is_operational, k.tourist_region, k.activity_type, k.accessibility_label, k.last_modified, k.has_website, k.has_phonenumber, k.has_accessibility_info_url, k.has_email_address, k.hearing_impaired, k.deaf, k.blind, k.visually_impaired, k.mental_disability, k.autism, k.food_allergy, k.allergy, k.motoric_accessibility, k.hearing_impaired_details, k.deaf_details, k.blind_details, k.visually_impaired_details, k.mental_disability_details, k.autism_details, k.allergy_details, k.address_zipcode, k.address_housenumber, k.address_municipality, k.address_street_name
    FROM kept k CROSS JOIN bounds b
),
vjoined AS (
    SELECT v.snapshot, v.visitor_id, v.firstname, v.surname, v.email_address, v.birthdate,
           a.zipcode AS address_zipcode, a.housenumber AS address_housenumber,
           a.municipality AS address_municipality, a.street_name AS address_street_name,
           CASE v.snapshot WHEN 1 THEN TIMESTAMP '2024-02-01 00:00:00' ELSE TIMESTAMP '2024-03-01 00:00:00' END
               AS validity_start
    FROM visitor v JOIN address a ON a.address_id = v.address_id AND a.snapshot = v.snapshot
),
vcompared AS (
    SELECT *,
           lag(validity_start) OVER w IS NOT NULL
           AND lag(address_zipcode) OVER w IS NOT DISTINCT FROM address_zipcode
           AND lag(address_housenumber) OVER w IS NOT DISTINCT FROM address_housenumber
           AND lag(address_municipality) OVER w IS NOT DISTINCT FROM address_municipality
           AND lag(address_street_name) OVER w IS NOT DISTINCT FROM address_street_name AS unchanged
    FROM vjoined
    WINDOW w AS (PARTITION BY visitor_id ORDER BY validity_start)
),
vbounds AS (
    SELECT min(visitor_id) FILTER (WHERE snapshot = 1) AS lo1, max(visitor_id) FILTER (WHERE snapshot = 1) AS hi1,
           min(visitor_id) FILTER (WHERE snapshot = 2) AS lo2
    FROM vjoined
),
vlatest AS (
    SELECT visitor_id, arg_max_null(firstname, snapshot) AS firstname, arg_max_null(surname, snapshot) AS surname,
           arg_max_null(email_address, snapshot) AS email_address, arg_max_null(birthdate, snapshot) AS birthdate
    FROM vjoined GROUP BY visitor_id
),
vkept AS (SELECT * FROM vcompared WHERE NOT unchanged),
vdim AS (
    SELECT CAST(CASE k.snapshot WHEN 1 THEN k.visitor_id - b.lo1 + 1
                     ELSE k.visitor_id - b.lo2 + (b.hi1 - b.lo1 + 1) + 1 END AS BIGINT) AS visitor_sk,
           k.visitor_id, k.validity_start,
           lead(k.validity_start) OVER (PARTITION BY k.visitor_id ORDER BY k.validity_start) AS validity_end,
           l.firstname, l.surname, l.email_address,
           CAST(floor(epoch_us(CAST(l.birthdate AS TIMESTAMP)) / 1000000.0) AS BIGINT) AS birthdate_time_id,
           k.address_zipcode, k.address_housenumber, k.address_municipality, k.address_street_name
    FROM vkept k JOIN vlatest l ON l.visitor_id = k.visitor_id CROSS JOIN vbounds b
)
SELECT 'visitor' AS entity, visitor_id AS natural_id, max(validity_start) AS validity_start,
       arg_max_null(address_zipcode, validity_start) AS address_zipcode, CAST(NULL AS VARCHAR) AS activity_type
FROM vdim GROUP BY visitor_id
UNION ALL
SELECT 'activity', activity_id, max(validity_start), arg_max_null(address_zipcode, validity_start),
       arg_max_null(activity_type, validity_start)
FROM dim GROUP BY activity_id
