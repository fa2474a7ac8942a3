-- uses: staged_records
WITH tidy AS (
    SELECT feed, record_id, name = 'N/A' AS nameless,
           trim(lower(COLUMNS('name|email|phone|domain')), ' ')
    FROM staged_records
), digits AS (
    SELECT *, regexp_replace(split_part(phone_number, 'x', 1), '\D', '', 'g') AS dialled FROM tidy
)
SELECT feed, record_id,
       CASE WHEN NOT nameless THEN nullif(array_to_string(
           list_sort(regexp_extract_all(name, '[\pL\pM\p{Nd}]+')), ' '), '') END AS name_key,
       CASE WHEN email_address LIKE '_%@_%' AND email_address NOT LIKE '%@%@%'
                 AND email_address NOT LIKE '% %' THEN email_address END AS email_key,
       CASE WHEN length(dialled) >= 10 THEN right(dialled, 10) END AS phone_key,
       nullif(array_to_string([word FOR word IN regexp_extract_all(company_name, '[\pL\pM\p{Nd}]+')
                               IF word NOT IN ('inc', 'llc', 'ltd', 'corp')], ' '), '')
           AS company_key,
       nullif(split_part(regexp_replace(regexp_replace(company_domain, '^https?://', ''),
                                        '^www\.', ''), '/', 1), '') AS domain_key
FROM digits
