-- uses: cluster_contacts, stored = cluster_contacts(staged_records: old_records)
SELECT root_feed, root_id, ['created', 'grown', 'merged'][least(old_clusters, 2) + 1] AS event,
       old_clusters, old_records, new_records
FROM (
    SELECT c.root_feed, c.root_id, count(DISTINCT s.root_feed || s.root_id) AS old_clusters,
           count(s.root_id) AS old_records, count(*) - count(s.root_id) AS new_records
    FROM cluster_contacts AS c LEFT JOIN stored AS s USING (feed, record_id) GROUP BY ALL
)
WHERE new_records > 0
