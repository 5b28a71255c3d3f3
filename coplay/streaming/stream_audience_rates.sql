SELECT pkg, last_day, in_audience,
       count(*) FILTER (kind = 'show') AS shows, count(*) FILTER (kind = 'click') AS clicks,
       count(*) FILTER (kind = 'install') AS installs,
       clicks / nullif(shows, 0) AS ctr, installs / nullif(clicks, 0) AS cvr
FROM (SELECT pkg, kind, CAST(ts AS DATE) + unnest([0, 1, 2]) AS last_day,
             EXISTS (FROM waves w WHERE wave = 200 AND w.aid = e.aid) AS in_audience
      FROM ad_events e JOIN advertised USING (pkg)
      WHERE ts IS NOT NULL)
GROUP BY pkg, last_day, in_audience
