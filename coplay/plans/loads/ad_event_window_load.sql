SELECT kind, aid, pkg, ts, count(*) AS copies, min(dt) AS first_dt
FROM ad_events
WHERE pkg IS NOT NULL AND (SELECT max(dt) FROM ad_events) - CAST(ts AS DATE) BETWEEN 0 AND 2
GROUP BY ALL
