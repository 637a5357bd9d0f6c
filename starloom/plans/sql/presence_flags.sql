-- Presence of four contact fields: false for NULL or exactly '', no trimming.
SELECT snapshot, activity_id,
       coalesce(website <> '', false) AS has_website,
       coalesce(phonenumber <> '', false) AS has_phonenumber,
       coalesce(accessibility_info_url <> '', false) AS has_accessibility_info_url,
       coalesce(email_address <> '', false) AS has_email_address
FROM activity
