-- uses: match_pairs
SELECT left_feed, right_feed, email_address, count(*) AS pairs
FROM match_pairs GROUP BY ALL HAVING pairs >= 10
