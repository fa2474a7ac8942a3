-- uses: resolve_contacts, keys = standardize_contacts(staged_records: contacts_as_records)
SELECT name_key, email_key, count(*) AS contacts, min(contact_id) AS first_contact_id,
       count(DISTINCT name) AS name_count, count(DISTINCT phone_number) AS phone_count
FROM resolve_contacts JOIN keys ON record_id = contact_id
WHERE name_key IS NOT NULL AND email_key IS NOT NULL
GROUP BY ALL HAVING contacts >= 2
