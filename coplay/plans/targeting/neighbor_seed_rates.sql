SELECT o.pkg, pkg2name AS neighbor, count(DISTINCT h.aid) AS installers,
       count(*) FILTER (kind = 'show') AS shows, count(*) FILTER (kind = 'click') AS clicks,
       count(*) FILTER (kind = 'install') AS installs,
       clicks / nullif(shows, 0) AS ctr, installs / nullif(clicks, 0) AS cvr
FROM advertised o
JOIN related ON pkg1name = o.pkg AND rn <= 20
LEFT JOIN holdings h ON h.pkg = pkg2name
LEFT JOIN ad_events e ON e.aid = h.aid AND e.pkg = o.pkg
GROUP BY o.pkg, pkg2name
