-- uses: combine_contacts_corrected
SELECT * REPLACE (coalesce(intent_signals, '[]') AS intent_signals) FROM combine_contacts_corrected
