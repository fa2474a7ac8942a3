-- uses: cluster_contacts, record_links
WITH RECURSIVE reached (node, hops) USING KEY (node) AS (
    SELECT DISTINCT {feed: root_feed, id: root_id}, 0 FROM cluster_contacts
    UNION ALL
    SELECT DISTINCT b, hops + 1 FROM reached JOIN record_links ON a = node
    WHERE NOT EXISTS (FROM recurring.reached AS so_far WHERE so_far.node = b)
)
SELECT a.feed, a.id AS record_id, here.hops, b.feed AS via_feed, b.id AS via_id, rule
FROM record_links
JOIN reached AS here ON here.node = a
JOIN reached AS nearer ON nearer.node = b AND nearer.hops = here.hops - 1
QUALIFY 1 = row_number() OVER (PARTITION BY a ORDER BY b)
