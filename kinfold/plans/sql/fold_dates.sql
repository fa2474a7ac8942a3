-- uses: project_contacts
SELECT acme_id, rapid_id, crm_id, created_at, updated_at FROM project_contacts
