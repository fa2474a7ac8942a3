-- uses: staged_records, record_links
WITH RECURSIVE labels (node, root) USING KEY (node) AS (
    SELECT {feed: feed, id: record_id}, {feed: feed, id: record_id} FROM staged_records
    UNION ALL
    SELECT b, min(labels.root)
    FROM labels JOIN record_links ON a = labels.node
    JOIN recurring.labels AS so_far ON so_far.node = b AND labels.root < so_far.root
    GROUP BY b
)
SELECT node.feed, node.id AS record_id, root.feed AS root_feed, root.id AS root_id,
       count(*) OVER (PARTITION BY root) AS cluster_size
FROM labels
