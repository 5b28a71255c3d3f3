WITH RECURSIVE links AS MATERIALIZED (
    SELECT x.pkg1name AS src, x.pkg2name AS dst
    FROM related x JOIN related y ON x.pkg1name = y.pkg2name AND x.pkg2name = y.pkg1name
    WHERE x.rn <= 20 AND y.rn <= 20
    UNION SELECT pkg1name, pkg1name FROM ranking
),
labels(step, pkgname, community) AS (
    SELECT 0, src, src FROM links WHERE src = dst
    UNION ALL
    SELECT step + 1, dst, first(community ORDER BY votes DESC, community)
    FROM (SELECT step, dst, community, count(*) AS votes
          FROM labels JOIN links ON src = pkgname WHERE step < 10 GROUP BY ALL)
    GROUP BY step, dst
)
SELECT pkgname, community, count(*) OVER (PARTITION BY community) AS community_size
FROM labels
WHERE step = 10
