-- uses: staged_records, standardize_contacts, cluster_contacts
WITH cells AS (
    SELECT feed, record_id, root_feed, root_id, updated_at,
           unnest(['email_address', 'phone_number', 'title', 'company_name']) AS field,
           unnest([email_address, phone_number, title, company_name]) AS value,
           unnest([email_key, nullif(phone_key, '0000000000'), nullif(trim(lower(title), ' '), ''),
                   company_key]) AS key
    FROM staged_records
    JOIN standardize_contacts USING (feed, record_id) JOIN cluster_contacts USING (feed, record_id)
), proposals AS (
    FROM (SELECT *, count(key) OVER (PARTITION BY root_feed, root_id, field, key) AS support
          FROM cells)
    WHERE support >= 2
    QUALIFY 1 = row_number() OVER (
        PARTITION BY root_feed, root_id, field
        ORDER BY updated_at DESC NULLS LAST, support DESC, key DESC, value DESC)
)
SELECT c.record_id, field, CASE WHEN c.key IS NULL THEN 'fill' ELSE 'refresh' END AS action,
       c.value AS current_value, p.value AS proposed_value, support, p.updated_at AS last_seen
FROM cells AS c JOIN proposals AS p USING (root_feed, root_id, field)
WHERE c.feed = 'crm' AND (c.key IS NULL OR (c.key <> p.key AND c.updated_at < p.updated_at))
