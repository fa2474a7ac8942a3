-- uses: acme_crm_links
SELECT * EXCLUDE (title, company_domain) FROM acme_crm_links
