SELECT c.aid, c.pkg, c.ts AS click_ts, max(s.ts) AS show_ts, max(s.ts) IS NOT NULL AS "matched"
FROM ad_clicks c
LEFT JOIN ad_shows s
    ON s.aid = c.aid AND s.pkg = c.pkg AND s.ts BETWEEN c.ts - INTERVAL 1 HOUR AND c.ts
WHERE c.aid IS NOT NULL AND c.pkg IS NOT NULL AND c.ts IS NOT NULL
GROUP BY ALL
