WITH moves AS (
    SELECT x.pkgname AS pkg1, y.pkgname AS pkg2, count(DISTINCT x.aid) AS users
    FROM history_rows x JOIN history_rows y ON x.aid = y.aid AND x.pkgname <> y.pkgname
    WHERE CAST(y.uptime AS HUGEINT) - x.uptime BETWEEN 1 AND 1800
    GROUP BY ALL
)
SELECT m.pkg1, m.pkg2, m.users, coalesce(back.users, 0) AS reverse_users,
       CAST(row_number() OVER (PARTITION BY m.pkg1 ORDER BY m.users DESC, m.pkg2) AS INT) AS rn
FROM moves m LEFT JOIN moves back ON back.pkg1 = m.pkg2 AND back.pkg2 = m.pkg1
QUALIFY rn <= 20
