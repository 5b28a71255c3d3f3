SELECT pkgname, count(*) FILTER (NOT heavy) AS num, count(DISTINCT aid) FILTER (NOT heavy) AS users,
       count(*) FILTER (heavy) AS heavy_rows
FROM (SELECT *, aid IS NOT NULL AND n > 50 AS heavy FROM game_rows)
GROUP BY pkgname
HAVING num > 0
