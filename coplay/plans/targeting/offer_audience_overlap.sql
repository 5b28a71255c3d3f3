WITH own AS (
    SELECT *, count(*) OVER (PARTITION BY pkg) AS users
    FROM (SELECT DISTINCT pkg, aid FROM list_matches WHERE rn <= 20)
)
SELECT x.pkg AS pkg1, y.pkg AS pkg2, x.users AS users1, y.users AS users2, count(*) AS shared,
       shared / (users1 + users2 - shared) AS jaccard
FROM own x JOIN own y ON x.aid = y.aid AND x.pkg < y.pkg
GROUP BY x.pkg, y.pkg, x.users, y.users
