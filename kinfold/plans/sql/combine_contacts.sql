-- uses: project_contacts
SELECT * EXCLUDE (acme_id, rapid_id, crm_id) FROM project_contacts
