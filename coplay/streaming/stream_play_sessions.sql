WITH marked AS (
    SELECT aid, pkgname, uptime,
           CAST(uptime AS HUGEINT) - lag(uptime) OVER (PARTITION BY aid ORDER BY uptime) > 1800 AS opens
    FROM game_rows WHERE aid IS NOT NULL AND usable
)
SELECT aid, min(uptime) AS first_uptime, max(uptime) AS last_uptime, count(*) AS runs,
       count(DISTINCT pkgname) AS games
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY aid ORDER BY uptime) AS session
      FROM marked)
GROUP BY aid, session
