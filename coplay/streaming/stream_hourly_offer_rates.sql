SELECT pkg, date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (kind = 'show') AS shows, count(*) FILTER (kind = 'click') AS clicks,
       count(*) FILTER (kind = 'install') AS installs,
       clicks / nullif(shows, 0) AS ctr, installs / nullif(clicks, 0) AS cvr
FROM ad_events JOIN advertised USING (pkg)
WHERE ts IS NOT NULL
GROUP BY pkg, hour_start
