WITH everyone AS (
    SELECT pkg,
           count(*) FILTER (kind = 'show') AS shows, count(*) FILTER (kind = 'click') AS clicks,
           count(*) FILTER (kind = 'install') AS installs,
           clicks / nullif(shows, 0) AS ctr, installs / nullif(clicks, 0) AS cvr
    FROM ad_events GROUP BY pkg
),
targeted AS (
    SELECT pkg, wave,
           count(*) FILTER (kind = 'show') AS shows, count(*) FILTER (kind = 'click') AS clicks,
           count(*) FILTER (kind = 'install') AS installs,
           clicks / nullif(shows, 0) AS ctr, installs / nullif(clicks, 0) AS cvr
    FROM (SELECT pkg, unnest([20, 40, 100, 200]) AS wave FROM advertised)
    LEFT JOIN (SELECT * FROM ad_events JOIN waves USING (aid)) USING (pkg, wave)
    GROUP BY pkg, wave
)
SELECT t.*, t.ctr / nullif(e.ctr, 0) AS ctr_lift, t.cvr / nullif(e.cvr, 0) AS cvr_lift
FROM targeted t LEFT JOIN everyone e USING (pkg)
