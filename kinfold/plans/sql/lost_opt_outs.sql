-- uses: resolve_contacts, stage_rapid_feed, opt_outs
SELECT contact_id, c.name, c.email_address, c.phone_number,
       count(*) AS requests, max(s.updated_at) AS last_requested
FROM resolve_contacts AS c
JOIN stage_rapid_feed AS s ON s.email_address = c.email_address
WHERE NOT c.do_not_call AND s.record_id IN (FROM opt_outs)
GROUP BY ALL
