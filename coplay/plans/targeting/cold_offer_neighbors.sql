WITH categories AS (
    SELECT pkgname, gp FROM app_runs WHERE gp IS NOT NULL GROUP BY pkgname, gp
    QUALIFY row_number() OVER (PARTITION BY pkgname ORDER BY count(*) DESC, gp) = 1
),
candidates AS (
    SELECT o.pkg, p.pkgname AS neighbor, p.num, r.rn AS place,
           CASE WHEN r.rn IS NOT NULL THEN 1 WHEN mine.gp = theirs.gp THEN 2 ELSE 3 END AS tier
    FROM advertised o
    JOIN popularity p ON p.pkgname <> o.pkg
    LEFT JOIN related r ON r.pkg1name = o.pkg AND r.pkg2name = p.pkgname
    LEFT JOIN categories mine ON mine.pkgname = o.pkg
    LEFT JOIN categories theirs ON theirs.pkgname = p.pkgname
)
SELECT pkg,
       CAST(row_number() OVER (
            PARTITION BY pkg ORDER BY tier, place, num DESC, neighbor) AS INT) AS rn,
       neighbor, ['similar', 'category', 'popular'][tier] AS source
FROM candidates
QUALIFY rn <= 200
