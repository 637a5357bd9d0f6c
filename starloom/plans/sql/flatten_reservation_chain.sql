-- Bookings joined to visitor, activity and both addresses within the snapshot; repeats stay.
SELECT r.snapshot, r.visitor_id, r.activity_id, r.booking_time, r.attendees,
       va.zipcode AS zipcode_from, aa.zipcode AS zipcode_to, ac.activity_type
FROM reservation r
JOIN visitor v ON v.visitor_id = r.visitor_id AND v.snapshot = r.snapshot
JOIN address va ON va.address_id = v.address_id AND va.snapshot = r.snapshot
JOIN activity ac ON ac.activity_id = r.activity_id AND ac.snapshot = r.snapshot
JOIN address aa ON aa.address_id = ac.address_id AND aa.snapshot = r.snapshot
