-- uses: link_chain, field_values
SELECT acme_id, rapid_id, crm_id, field,
       max(value) FILTER (feed = 'acme') AS acme_value,
       max(value) FILTER (feed = 'rapid') AS rapid_value,
       max(value) FILTER (feed = 'crm') AS crm_value,
       coalesce(acme_value, rapid_value, crm_value) AS chosen_value
FROM (SELECT acme_id, rapid_id, crm_id, unnest(['acme', 'rapid', 'crm']) AS feed,
             unnest([acme_id, rapid_id, crm_id]) AS record_id FROM link_chain)
JOIN field_values USING (feed, record_id)
GROUP BY acme_id, rapid_id, crm_id, field
HAVING count(DISTINCT nullif(value, 'N/A')) >= 2
