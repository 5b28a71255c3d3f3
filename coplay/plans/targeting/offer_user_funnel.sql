WITH first_shows AS (
    SELECT aid, pkg, min(ts) AS ts FROM ad_shows WHERE aid IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
first_clicks AS (
    SELECT aid, pkg, min(c.ts) AS ts
    FROM first_shows s JOIN ad_clicks c USING (aid, pkg) WHERE c.ts >= s.ts GROUP BY ALL
),
conversions AS (
    SELECT DISTINCT aid, pkg
    FROM first_clicks c JOIN ad_installs i USING (aid, pkg) WHERE i.ts >= c.ts
)
SELECT *, clicked / nullif(shown, 0) AS user_ctr, installed / nullif(clicked, 0) AS user_cvr
FROM (SELECT pkg, (SELECT count(*) FROM first_shows e WHERE e.pkg = o.pkg) AS shown,
             (SELECT count(*) FROM first_clicks e WHERE e.pkg = o.pkg) AS clicked,
             (SELECT count(*) FROM conversions e WHERE e.pkg = o.pkg) AS installed
      FROM advertised o)
