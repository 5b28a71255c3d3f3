WITH RECURSIVE edges AS MATERIALIZED (
    SELECT pkg1name AS src, pkg2name AS dst,
           pow(10, value) / sum(pow(10, value)) OVER (PARTITION BY pkg1name) AS share
    FROM related WHERE rn <= 20
    UNION ALL SELECT pkg1name, pkg1name, 0 FROM related WHERE rn = 1
),
scores(step, pkgname, score) AS (
    SELECT 0, src, 1 / count(*) OVER () FROM edges WHERE src = dst
    UNION ALL
    SELECT step + 1, dst, 0.15 / count(*) OVER () + 0.85 * sum(score * share)
    FROM scores JOIN edges ON src = pkgname
    WHERE step < 20
    GROUP BY step, dst
)
SELECT pkgname, score FROM scores WHERE step = 20
