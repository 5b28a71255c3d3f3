WITH events AS (
    SELECT e.*, coalesce((SELECT min(wave) FROM waves w WHERE w.aid = e.aid), 0) AS ring
    FROM ad_events e JOIN advertised USING (pkg)
)
SELECT ring, count(DISTINCT aid) FILTER (kind = 'show') AS shown_users,
       count(*) FILTER (kind = 'show') AS shows, count(*) FILTER (kind = 'click') AS clicks,
       count(*) FILTER (kind = 'install') AS installs,
       clicks / nullif(shows, 0) AS ctr, installs / nullif(clicks, 0) AS cvr
FROM (SELECT 0 AS ring UNION ALL SELECT wave FROM wave_cuts) LEFT JOIN events USING (ring)
GROUP BY ring
