-- uses: resolve_contacts
SELECT * FROM resolve_contacts
