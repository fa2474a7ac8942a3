SELECT rapid_id, crm_id, same_person AS label, reviewed_at FROM pair_reviews
WHERE same_person IS NOT NULL
  AND rapid_id IN (SELECT record_id FROM rapid_feed) AND crm_id IN (SELECT record_id FROM crm_feed)
QUALIFY 1 = row_number() OVER (
    PARTITION BY rapid_id, crm_id ORDER BY reviewed_at DESC, review_id DESC)
