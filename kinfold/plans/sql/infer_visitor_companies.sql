-- uses: staged_records, standardize_contacts
WITH sightings AS (FROM staged_records JOIN standardize_contacts USING (feed, record_id)),
offices AS (
    SELECT ip_address, domain_key AS proposed_domain, count(*) AS support,
           support / sum(support) OVER (PARTITION BY ip_address) AS share
    FROM sightings WHERE domain_key IS NOT NULL GROUP BY ip_address, domain_key
)
SELECT record_id, offices.* FROM sightings JOIN offices USING (ip_address)
WHERE domain_key IS NULL AND support >= 2 AND share >= 0.8
