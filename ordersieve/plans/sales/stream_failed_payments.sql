SELECT payment_method, count(*) AS count
FROM clean_topic
WHERE payment_status = 'FAILED'
GROUP BY ALL
