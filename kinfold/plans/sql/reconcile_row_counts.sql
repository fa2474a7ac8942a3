-- uses: keep_latest, link_sources, link_chain, resolve_contacts
SELECT (SELECT count(*) FROM crm_feed) AS crm_rows,
       (SELECT count(*) FROM acme_feed) AS acme_rows,
       (SELECT count(*) FROM rapid_feed) AS rapid_rows,
       (SELECT count(*) FROM keep_latest) AS rapid_kept,
       (SELECT count(*) FROM link_sources) AS linked_rows,
       (SELECT count(rapid_id) FROM link_sources WHERE crm_id IS NOT NULL) AS linked_pairs,
       (SELECT count(*) FROM link_chain) AS combined_rows,
       (SELECT count(acme_id) FROM link_chain WHERE rapid_id IS NOT NULL OR crm_id IS NOT NULL)
           AS combined_pairs,
       (SELECT count(*) FROM resolve_contacts) AS contacts
