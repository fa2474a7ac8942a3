-- uses: contacts = resolve_contacts(raw_records: newest_records)
SELECT * FROM contacts
