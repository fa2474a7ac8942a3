-- uses: resolve_contacts
SELECT 'contacts' AS feed, contact_id AS record_id, * FROM resolve_contacts
