-- uses: standardize_contacts
WITH uses AS (
    UNPIVOT (FROM standardize_contacts WHERE feed <> 'acme')
    ON COLUMNS('_key') INTO NAME key_name VALUE value
), shared AS (
    SELECT key_name, value,
           count(*) FILTER (feed = 'rapid') AS r, count(*) FILTER (feed = 'crm') AS c
    FROM uses GROUP BY ALL HAVING r > 0 AND c > 0
)
SELECT key_name, count(value) AS blocks, CAST(coalesce(sum(r * c), 0) AS BIGINT) AS pairs,
       first(value ORDER BY r * c DESC, value) AS top_value, coalesce(max(r * c), 0) AS top_pairs,
       CAST((SELECT count(*) FROM rapid_feed) - coalesce(sum(r), 0) AS BIGINT) AS rapid_unpaired,
       CAST((SELECT count(*) FROM crm_feed) - coalesce(sum(c), 0) AS BIGINT) AS crm_unpaired
FROM unnest(['name_key', 'email_key', 'phone_key', 'company_key', 'domain_key']) AS k (key_name)
LEFT JOIN shared USING (key_name)
GROUP BY key_name
