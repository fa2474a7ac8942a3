-- uses: standardize_contacts, staged_records
WITH careers AS (
    SELECT *, row_number() OVER (
        PARTITION BY name_key, phone_key ORDER BY updated_at, feed, record_id) AS step
    FROM standardize_contacts JOIN staged_records USING (feed, record_id)
    WHERE COLUMNS('(name|phone|company|domain)_key|updated_at') IS NOT NULL
)
SELECT now.feed, now.record_id, name_key, phone_key, was.company_key AS from_company,
       now.company_key AS to_company, was.updated_at AS last_seen, now.updated_at AS first_seen
FROM careers AS now JOIN careers AS was USING (name_key, phone_key)
WHERE was.step = now.step - 1 AND was.updated_at < now.updated_at
  AND was.company_key <> now.company_key AND was.domain_key <> now.domain_key
  AND NOT EXISTS (FROM careers AS later
                  WHERE later.name_key = now.name_key AND later.phone_key = now.phone_key
                    AND later.step > now.step AND later.company_key = was.company_key)
