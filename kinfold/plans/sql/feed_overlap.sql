-- uses: link_chain
SELECT acme_id IS NOT NULL AS in_acme, rapid_id IS NOT NULL AS in_rapid,
       crm_id IS NOT NULL AS in_crm, count(*) AS linked_rows,
       count(DISTINCT acme_id) AS acme_records, count(DISTINCT rapid_id) AS rapid_records,
       count(DISTINCT crm_id) AS crm_records, count(DISTINCT email_address) AS emails
FROM link_chain GROUP BY ALL
