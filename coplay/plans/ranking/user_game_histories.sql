SELECT aid, list({'pkgname': pkgname, 'uptime': uptime} ORDER BY uptime, pkgname) AS history,
       CAST(count(*) AS INT) AS runs, CAST(count(DISTINCT pkgname) AS INT) AS games
FROM history_rows
GROUP BY aid
