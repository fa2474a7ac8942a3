-- uses: staged_records
SELECT l.feed AS left_feed, l.record_id AS left_id, r.feed AS right_feed, r.record_id AS right_id,
       l.email_address,
       CASE WHEN 'N/A' IN (l.name, r.name) THEN 'unknown' WHEN l.name = r.name THEN 'equal'
       END AS name_match,
       CASE WHEN l.company_name = r.company_name AND l.company_domain = r.company_domain THEN 'both'
            WHEN l.company_name = r.company_name THEN 'name'
            WHEN l.company_domain = r.company_domain THEN 'domain'
       END AS company_match
FROM staged_records AS l
JOIN staged_records AS r ON l.email_address = r.email_address AND l.feed < r.feed
WHERE name_match IS NOT NULL AND company_match IS NOT NULL
