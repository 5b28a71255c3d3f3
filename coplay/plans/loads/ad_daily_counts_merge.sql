SELECT coalesce(CAST(ts AS DATE), dt) AS event_day, pkg,
       count(*) FILTER (kind = 'show') AS shows, count(*) FILTER (kind = 'click') AS clicks,
       count(*) FILTER (kind = 'install') AS installs,
       clicks / nullif(shows, 0) AS ctr, installs / nullif(clicks, 0) AS cvr,
       max(dt) AS last_dt
FROM ad_events
WHERE pkg IS NOT NULL
GROUP BY event_day, pkg
