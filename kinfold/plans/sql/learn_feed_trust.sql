-- uses: field_values
WITH RECURSIVE claims AS (
    SELECT field, email_address, feed,
           first(value ORDER BY updated_at DESC NULLS LAST, record_id DESC) AS claim
    FROM field_values WHERE email_address IS NOT NULL AND value <> 'N/A'
    GROUP BY field, email_address, feed
    QUALIFY count(*) OVER (PARTITION BY field, email_address) >= 2
), fitted (iteration, field, feed, claims, trust) AS (
    SELECT 0, field, feed, count(*), CAST(1 AS DOUBLE) FROM claims GROUP BY ALL
    UNION ALL
    SELECT iteration + 1, field, feed, count(*), avg(support)
    FROM (
        SELECT iteration, own.field, own.feed, own.email_address,
               sum(trust) FILTER (other.claim = own.claim) / sum(trust) AS support
        FROM claims AS own JOIN claims AS other USING (field, email_address)
        JOIN fitted ON fitted.field = other.field AND fitted.feed = other.feed
        WHERE iteration < 10 GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT field, feed, claims, trust FROM fitted WHERE iteration = 10
