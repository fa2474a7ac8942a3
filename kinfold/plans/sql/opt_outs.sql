-- The sightings that ask not to be called, in any accepted spelling.
SELECT record_id FROM rapid_feed WHERE translate(do_not_call, 'TRUE', 'true') IN ('true', '1')
