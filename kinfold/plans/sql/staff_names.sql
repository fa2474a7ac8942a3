-- uses: standardize_contacts
SELECT domain_key, name_key, count(*) AS records FROM standardize_contacts
WHERE domain_key IS NOT NULL AND name_key IS NOT NULL GROUP BY ALL
