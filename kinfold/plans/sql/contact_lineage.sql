-- uses: linked_records, resolve_contacts
SELECT feed, record_id, contact_id, count(*) AS linked_rows
FROM linked_records AS l
JOIN resolve_contacts AS c ON c.name = l.name AND c.phone_number = coalesce(l.phone_number, 'N/A')
GROUP BY ALL
