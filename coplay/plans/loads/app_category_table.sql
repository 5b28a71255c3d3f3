SELECT pkgname,
       first(gp ORDER BY all_rows DESC, gp) FILTER (gp IS NOT NULL) AS main_gp,
       first(gp ORDER BY dt DESC, day_rows DESC, gp) FILTER (gp IS NOT NULL) AS latest_gp,
       count(DISTINCT gp) AS categories,
       count(*) FILTER (starts_with(gp, 'game_')) AS game_rows,
       count(*) FILTER (NOT starts_with(gp, 'game_')) AS other_rows,
       count(*) FILTER (gp IS NULL) AS unknown_rows
FROM (SELECT *, count(*) OVER (PARTITION BY pkgname, gp) AS all_rows,
             count(*) OVER (PARTITION BY pkgname, gp, dt) AS day_rows
      FROM app_runs WHERE pkgname IS NOT NULL)
GROUP BY pkgname
