-- uses: link_chain, linked_records
WITH copies AS (
    SELECT email_address, feed, record_id, count(*) AS n FROM linked_records GROUP BY ALL
)
SELECT email_address, count(*) AS linked_rows, count(DISTINCT acme_id) AS acme_records,
       count(DISTINCT rapid_id) AS rapid_records, count(DISTINCT crm_id) AS crm_records, max_copies
FROM link_chain
JOIN (SELECT email_address, max(n) AS max_copies FROM copies GROUP BY ALL) USING (email_address)
WHERE max_copies >= 2 GROUP BY ALL
