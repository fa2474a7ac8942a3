-- uses: labelled_pairs, staged_records, standardize_contacts, match_pairs
WITH records AS (FROM staged_records JOIN standardize_contacts USING (feed, record_id)),
predictions AS (
    SELECT label,
           (rapid_id, crm_id) IN (SELECT (right_id, left_id) FROM match_pairs
                                  WHERE left_feed = 'crm') AS email_name_company,
           r.name = c.name AND ifnull(r.phone_number, 'N/A') = ifnull(c.phone_number, 'N/A')
               AS name_phone,
           (r.email_key = c.email_key) IS TRUE AS email_key,
           (r.name_key = c.name_key AND r.domain_key = c.domain_key) IS TRUE AS name_domain_keys
    FROM labelled_pairs
    JOIN records AS r ON r.feed = 'rapid' AND r.record_id = rapid_id
    JOIN records AS c ON c.feed = 'crm' AND c.record_id = crm_id
)
SELECT rule, count(*) FILTER (says AND label) AS true_pos,
       count(*) FILTER (says AND NOT label) AS false_pos,
       count(*) FILTER (NOT says AND label) AS false_neg,
       count(*) FILTER (NOT says AND NOT label) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision,
       true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM unnest(['email_name_company', 'name_phone', 'email_key', 'name_domain_keys']) AS rules (rule)
LEFT JOIN (UNPIVOT predictions ON COLUMNS(* EXCLUDE (label)) INTO NAME rule VALUE says) USING (rule)
GROUP BY rule
