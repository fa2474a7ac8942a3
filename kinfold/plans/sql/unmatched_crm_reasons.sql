-- uses: stage_crm_feed, stage_rapid_feed, keep_latest, link_sources
SELECT record_id, email_address,
       CASE WHEN email_address IS NULL THEN 'no_email'
            WHEN EXISTS (FROM keep_latest AS k WHERE k.email_address = c.email_address
                         AND (k.name = c.name OR 'N/A' IN (k.name, c.name))) THEN 'company_differs'
            WHEN email_address IN (SELECT email_address FROM keep_latest) THEN 'name_differs'
            WHEN email_address IN (SELECT email_address FROM stage_rapid_feed)
                 THEN 'dropped_as_duplicate'
            WHEN trim(lower(email_address), ' ')
                 IN (SELECT trim(lower(email_address), ' ') FROM stage_rapid_feed)
                 THEN 'email_spelling'
            ELSE 'not_in_rapid'
       END AS reason
FROM stage_crm_feed AS c
WHERE record_id IN (SELECT crm_id FROM link_sources WHERE rapid_id IS NULL)
