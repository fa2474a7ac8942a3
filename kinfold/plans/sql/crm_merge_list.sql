-- uses: stage_crm_feed
SELECT record_id, first_value(record_id) OVER entries AS survivor_id, name, phone_number,
       count(*) OVER (PARTITION BY name, phone_number) AS group_size,
       email_address IS NOT NULL
           AND email_address IS DISTINCT FROM first_value(email_address) OVER entries AS email_lost
FROM stage_crm_feed
WHERE name <> 'N/A' AND phone_number <> 'N/A'
WINDOW entries AS (
    PARTITION BY name, phone_number ORDER BY updated_at DESC NULLS LAST, record_id DESC)
QUALIFY record_id <> survivor_id
