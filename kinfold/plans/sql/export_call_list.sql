-- uses: golden_records, cluster_contacts, standardize_contacts
-- uses: golden_keys = standardize_contacts(staged_records: golden_as_records)
WITH blocked AS (
    SELECT phone_key FROM standardize_contacts
    JOIN cluster_contacts USING (feed, record_id) JOIN golden_records USING (root_feed, root_id)
    WHERE do_not_call
)
SELECT phone_key, count(*) OVER (PARTITION BY phone_key) AS people, root_feed, root_id, name,
       company_name, coalesce(country, 'unknown') AS country
FROM golden_records JOIN golden_keys ON feed = root_feed AND record_id = root_id
ANTI JOIN blocked USING (phone_key)
WHERE phone_key <> '0000000000'
QUALIFY 1 = row_number() OVER (
    PARTITION BY phone_key ORDER BY updated_at DESC NULLS LAST, root_feed, root_id)
