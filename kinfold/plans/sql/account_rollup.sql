-- uses: resolve_contacts_corrected, signal_topics
WITH leading_topics AS (
    SELECT company_name, topic AS top_topic
    FROM resolve_contacts_corrected JOIN signal_topics USING (intent_signals)
    GROUP BY company_name, topic
    QUALIFY 1 = row_number() OVER (PARTITION BY company_name ORDER BY count(*) DESC, topic)
)
SELECT company_name, count(*) AS contacts, count(*) FILTER (do_not_call) AS opted_out,
       count(*) FILTER (NOT do_not_call AND phone_number <> 'N/A') AS callable,
       count(*) FILTER (email_address <> 'N/A') AS with_email,
       count(*) FILTER (intent_signals IN (SELECT intent_signals FROM signal_topics))
           AS with_intent,
       top_topic, max(updated_at) AS last_updated
FROM resolve_contacts_corrected LEFT JOIN leading_topics USING (company_name)
WHERE company_name <> 'N/A' GROUP BY company_name, top_topic
