SELECT 'crm' AS feed, * FROM crm_feed
UNION ALL BY NAME SELECT 'acme' AS feed, * FROM acme_feed
UNION ALL BY NAME SELECT 'rapid' AS feed, * FROM rapid_feed
