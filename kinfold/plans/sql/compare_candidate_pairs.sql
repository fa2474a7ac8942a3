-- uses: standardize_contacts
WITH records AS (
    SELECT *, count(DISTINCT name_key) OVER (PARTITION BY email_key) <= 10 AS personal_email,
              count(DISTINCT name_key) OVER (PARTITION BY phone_key) <= 10 AS personal_phone
    FROM standardize_contacts WHERE feed <> 'acme'
), r AS (FROM records WHERE feed = 'rapid'), c AS (FROM records WHERE feed = 'crm'),
pairs AS (
    SELECT r.record_id AS rapid_id, c.record_id AS crm_id
    FROM r JOIN c USING (name_key, domain_key)
    UNION SELECT r.record_id, c.record_id FROM r JOIN c USING (email_key) WHERE r.personal_email
    UNION SELECT r.record_id, c.record_id FROM r JOIN c USING (phone_key) WHERE r.personal_phone
)
SELECT rapid_id, crm_id,
       array_to_string([CASE same WHEN TRUE THEN '1' WHEN FALSE THEN '0' ELSE '?' END FOR same IN [
           r.name_key = c.name_key, r.email_key = c.email_key, r.phone_key = c.phone_key,
           r.company_key = c.company_key, r.domain_key = c.domain_key]], '') AS pattern,
       CAST(5 - length(replace(pattern, '1', '')) AS INTEGER) AS agreements
FROM pairs JOIN r ON r.record_id = rapid_id JOIN c ON c.record_id = crm_id
