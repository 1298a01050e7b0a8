-- uses: attempts
SELECT collector_id, to_timestamp((epoch_us(started_at) // 300000000 - back) * 300) AS window_start,
    count(*) AS attempts, count(*) FILTER (status_code = 429) AS rate_limited
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM attempts)
GROUP BY collector_id, window_start
HAVING rate_limited >= 3 AND rate_limited * 5 >= count(*)
