WITH RECURSIVE links AS MATERIALIZED (
    SELECT x.pkg1name AS src, x.pkg2name AS dst
    FROM related x JOIN related y ON x.pkg1name = y.pkg2name AND x.pkg2name = y.pkg1name
    WHERE x.rn <= 3 AND y.rn <= 3
),
connected(pkgname, other) AS (
    SELECT pkg1name, pkg1name FROM ranking
    UNION
    SELECT pkgname, dst FROM connected JOIN links ON src = other
)
SELECT pkgname, min(other) AS cluster_name, count(*) AS cluster_size,
       (SELECT CAST(count(*) AS INT) FROM links WHERE src = pkgname) AS links
FROM connected
GROUP BY pkgname
