-- uses: resolve_contacts, resolve_contacts_corrected
WITH old AS (SELECT * EXCLUDE (contact_id, intent_signals) FROM resolve_contacts),
     new AS (SELECT * EXCLUDE (contact_id, intent_signals) FROM resolve_contacts_corrected),
     differences AS ((FROM old EXCEPT ALL FROM new) UNION ALL (FROM new EXCEPT ALL FROM old))
SELECT email_address, count(*) FILTER (is_old) AS literal_rows,
       count(*) FILTER (NOT is_old) AS corrected_rows,
       CASE WHEN corrected_rows = 0 THEN 'only_literal'
            WHEN literal_rows = 0 THEN 'only_corrected' ELSE 'differs' END AS change,
       bool_or(do_not_call AND NOT is_old) > bool_or(do_not_call AND is_old) AS opt_out_gained
FROM (SELECT *, TRUE AS is_old FROM old UNION ALL SELECT *, FALSE FROM new)
WHERE email_address IN (SELECT email_address FROM differences)
GROUP BY email_address
