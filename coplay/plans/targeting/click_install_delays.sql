SELECT i.pkg, count(*) AS installs, count(c.ts) AS with_click,
       count(*) FILTER (i.ts <= c.ts + INTERVAL 10 SECOND) AS within_10s,
       count(*) FILTER (i.ts <= c.ts + INTERVAL 1 HOUR) AS within_hour,
       count(*) FILTER (i.ts <= c.ts + INTERVAL 1 DAY) AS within_day
FROM (SELECT DISTINCT aid, pkg, ts FROM ad_installs
      WHERE aid IS NOT NULL AND pkg IS NOT NULL AND ts IS NOT NULL) i
ASOF LEFT JOIN ad_clicks c ON i.aid = c.aid AND i.pkg = c.pkg AND i.ts >= c.ts
GROUP BY i.pkg
