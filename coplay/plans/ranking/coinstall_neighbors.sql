WITH kept AS (
    SELECT * FROM holdings QUALIFY count(*) OVER (PARTITION BY aid) BETWEEN 2 AND 49
),
sized AS (
    SELECT *, CAST(count(*) OVER (PARTITION BY pkg) AS DOUBLE) AS num FROM kept
)
SELECT *, CAST(row_number() OVER (
               PARTITION BY pkg1 ORDER BY round(cosine, 9) DESC, pkg2) AS INT) AS rn
FROM (SELECT x.pkg AS pkg1, y.pkg AS pkg2, count(*) AS shared,
             count(*) / sqrt(x.num * y.num) AS cosine
      FROM sized x JOIN sized y ON x.aid = y.aid AND x.pkg <> y.pkg
      GROUP BY x.pkg, y.pkg, x.num, y.num)
QUALIFY rn <= 20
