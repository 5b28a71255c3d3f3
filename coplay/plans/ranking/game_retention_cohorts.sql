WITH played AS (
    SELECT DISTINCT pkgname, aid, DATE '1970-01-01' + CAST(uptime // 86400 AS INT) AS day
    FROM game_rows
    WHERE aid IS NOT NULL AND usable
      AND uptime >= (SELECT epoch(min(dt)) FROM app_runs)
      AND uptime < (SELECT epoch(max(dt)) + 86400 FROM app_runs)
), members AS (
    SELECT pkgname, aid, min(day) AS cohort_day, max(day) AS last_day FROM played GROUP BY ALL
), visits AS (
    SELECT pkgname, cohort_day, day, count(*) AS active_users
    FROM played JOIN members USING (pkgname, aid) GROUP BY ALL
)
SELECT pkgname, cohort_day, CAST(day - cohort_day AS INT) AS age, count(*) AS cohort_users,
       active_users, active_users / count(*) AS retention,
       count(*) FILTER (last_day >= day) AS remaining_users
FROM visits JOIN members USING (pkgname, cohort_day)
GROUP BY pkgname, cohort_day, day, active_users
