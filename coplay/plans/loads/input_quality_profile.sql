WITH logs AS (
    SELECT 'app_runs' AS source, dt, aid, pkgname AS app, uptime, gp FROM app_runs
    UNION ALL BY NAME
    SELECT 'device_installs' AS source, dt, aid, pkg AS app, ts FROM device_installs
    UNION ALL BY NAME
    SELECT 'ad_' || kind || 's' AS source, dt, aid, pkg AS app, ts FROM ad_events
),
counted AS (
    SELECT *, count(aid) OVER (PARTITION BY source, dt, aid) AS aid_rows,
           count(app) OVER (PARTITION BY source, dt, app) AS app_rows
    FROM logs
)
SELECT source, dt, count(*) AS row_count,
       count(*) - count(aid) AS null_aids, count(*) - count(app) AS null_apps,
       count(*) - count(DISTINCT row(aid, app, uptime, gp, ts)) AS repeated_rows,
       count(DISTINCT aid) AS users, count(DISTINCT app) AS apps,
       first(aid ORDER BY aid_rows DESC, aid) AS top_aid, max(aid_rows) AS top_aid_rows,
       first(app ORDER BY app_rows DESC, app) AS top_app, max(app_rows) AS top_app_rows
FROM counted
GROUP BY source, dt
