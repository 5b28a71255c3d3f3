WITH clicked AS (
    SELECT i.aid, i.pkg, i.ts AS install_ts, max(c.ts) AS click_ts,
           count(DISTINCT c.ts) AS prior_clicks
    FROM ad_installs i LEFT JOIN ad_clicks c ON c.aid = i.aid AND c.pkg = i.pkg AND c.ts <= i.ts
    WHERE i.aid IS NOT NULL AND i.pkg IS NOT NULL AND i.ts IS NOT NULL
    GROUP BY ALL
)
SELECT c.aid, c.pkg, install_ts, click_ts, max(s.ts) AS show_ts, prior_clicks
FROM clicked c LEFT JOIN ad_shows s ON s.aid = c.aid AND s.pkg = c.pkg AND s.ts <= click_ts
GROUP BY ALL
