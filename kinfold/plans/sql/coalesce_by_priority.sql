-- uses: acme_crm_links
SELECT * EXCLUDE (updated_at) FROM acme_crm_links WHERE acme_id IS NOT NULL AND crm_id IS NOT NULL
