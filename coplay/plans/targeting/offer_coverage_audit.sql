WITH facts AS (
    SELECT pkg, count(*) AS listings,
           (SELECT count(*) FROM app_runs WHERE pkgname = o.pkg) AS runs,
           (SELECT count(*) FROM game_rows WHERE pkgname = o.pkg) AS game_rows,
           (SELECT count(*) FROM related WHERE pkg1name = o.pkg) AS neighbors,
           EXISTS (FROM ad_shows e WHERE e.pkg = o.pkg) AS shown,
           EXISTS (FROM ad_clicks e WHERE e.pkg = o.pkg) AS clicked,
           EXISTS (FROM ad_installs e WHERE e.pkg = o.pkg) AS installed
    FROM offers o WHERE pkg IS NOT NULL GROUP BY pkg
)
SELECT pkg, listings, runs, game_rows, neighbors,
       CASE WHEN runs = 0 THEN 'never_run' WHEN game_rows = 0 THEN 'not_a_game'
            WHEN neighbors = 0 THEN 'isolated' WHEN neighbors < 200 THEN 'short_list'
            ELSE 'ok' END AS status,
       shown AND clicked AS in_ctr_report, clicked AND installed AS in_cvr_report
FROM facts
