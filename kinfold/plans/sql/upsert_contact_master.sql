-- uses: newest_contacts, stored = newest_contacts(cutoff: 2025-01-20)
WITH same AS (
    SELECT * EXCLUDE (contact_id) FROM stored
    INTERSECT SELECT * EXCLUDE (contact_id) FROM newest_contacts
)
SELECT contact_id, 'delete' AS action, * EXCLUDE (contact_id)
FROM stored ANTI JOIN newest_contacts USING (name, phone_number)
UNION ALL
SELECT s.contact_id, CASE WHEN same.name IS NULL THEN 'update' ELSE 'unchanged' END,
       n.* EXCLUDE (contact_id)
FROM newest_contacts AS n
JOIN stored AS s USING (name, phone_number) LEFT JOIN same USING (name, phone_number)
UNION ALL
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY name, phone_number) - 1,
       'insert', * EXCLUDE (contact_id)
FROM newest_contacts ANTI JOIN stored USING (name, phone_number)
