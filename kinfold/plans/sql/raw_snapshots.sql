SELECT 'crm' AS feed, * FROM crm_snapshots
UNION ALL BY NAME SELECT 'acme' AS feed, * FROM acme_snapshots
UNION ALL BY NAME SELECT 'rapid' AS feed, * FROM rapid_snapshots
