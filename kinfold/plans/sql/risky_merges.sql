-- uses: combine_contacts, resolve_contacts
SELECT contact_id, c.name, c.phone_number, count(*) AS row_count,
       count(DISTINCT r.email_address) AS email_count,
       count(DISTINCT r.company_domain) AS domain_count,
       'N/A' IN (c.name, c.phone_number) AS unknown_key, c.email_address AS kept_email
FROM combine_contacts AS r
JOIN resolve_contacts AS c ON c.name = r.name AND c.phone_number = coalesce(r.phone_number, 'N/A')
GROUP BY ALL HAVING email_count >= 2
