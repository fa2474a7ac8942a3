-- uses: link_chain
SELECT name, email_address, phone_number, country, favorite_color, title, company_name,
       company_domain, company_revenue, company_employees, company_industry, intent_signals,
       do_not_call,
       list_min([acme_created, rapid_created, crm_created]) AS created_at,
       list_max([acme_updated, rapid_updated, crm_updated]) AS updated_at,
       acme_id, rapid_id, crm_id
FROM link_chain
