-- uses: resolve_contacts
SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), 'N/A')
FROM (SELECT * REPLACE (upper(CAST(do_not_call AS VARCHAR)) AS do_not_call) FROM resolve_contacts)
