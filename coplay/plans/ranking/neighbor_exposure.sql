WITH links AS (
    SELECT * FROM related WHERE rn <= 20
)
SELECT pkgname, num, rank() OVER (ORDER BY num DESC) AS popularity_rank,
       (SELECT count(*) FROM links WHERE pkg2name = pkgname) AS listed_by,
       (SELECT count(*) FROM links WHERE pkg2name = pkgname AND rn = 1) AS first_for,
       (SELECT count(*) FROM links x
        JOIN links y ON x.pkg1name = y.pkg2name AND x.pkg2name = y.pkg1name
        WHERE x.pkg1name = pkgname) AS mutual
FROM popularity
WHERE pkgname IS NOT NULL
