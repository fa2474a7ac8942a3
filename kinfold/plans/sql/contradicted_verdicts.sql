-- uses: labelled_pairs, cluster_contacts
SELECT rapid_id, crm_id, CASE WHEN label THEN 'missed_link' ELSE 'false_merge' END AS finding,
       CAST(sum(cluster_size) AS BIGINT) AS records_at_stake, reviewed_at
FROM (
    SELECT DISTINCT p.* EXCLUDE (feed, record_id), root_feed, root_id, cluster_size
    FROM (SELECT *, unnest(['rapid', 'crm']) AS feed, unnest([rapid_id, crm_id]) AS record_id
          FROM labelled_pairs) AS p
    JOIN cluster_contacts USING (feed, record_id)
)
GROUP BY rapid_id, crm_id, label, reviewed_at HAVING label = (count(*) = 2)
