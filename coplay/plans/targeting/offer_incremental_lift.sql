WITH members AS (
    SELECT aid, pkg, min(ts) AS since,
           CASE WHEN min(arm) = max(arm) THEN min(arm) ELSE 'both' END AS arm
    FROM ad_test_groups
    WHERE aid IS NOT NULL AND ts IS NOT NULL AND arm IN ('treated', 'holdout')
    GROUP BY aid, pkg
), outcomes AS (
    SELECT pkg, arm,
           EXISTS (FROM ad_shows e WHERE e.aid = m.aid AND e.pkg = m.pkg AND e.ts >= since) AS shown,
           EXISTS (FROM (FROM ad_installs UNION ALL FROM device_installs) e
                   WHERE e.aid = m.aid AND e.pkg = m.pkg AND e.ts >= since) AS installed
    FROM members m
), counts AS (
    SELECT pkg, count(*) FILTER (arm = 'treated') AS treated,
           count(*) FILTER (arm = 'holdout') AS holdout,
           count(*) FILTER (arm = 'both') AS conflicts,
           count(*) FILTER (arm = 'treated' AND shown) AS treated_shown,
           count(*) FILTER (arm = 'holdout' AND shown) AS holdout_shown,
           count(*) FILTER (arm = 'treated' AND installed) AS treated_installers,
           count(*) FILTER (arm = 'holdout' AND installed) AS holdout_installers
    FROM advertised LEFT JOIN outcomes USING (pkg) GROUP BY pkg
)
SELECT * EXCLUDE (p, q), p - q AS lift, (p - q) * treated AS incremental_installs,
       sqrt(p * (1 - p) / treated + q * (1 - q) / holdout) AS std_error
FROM (SELECT *, treated_installers / nullif(treated, 0) AS p,
             holdout_installers / nullif(holdout, 0) AS q
      FROM counts)
