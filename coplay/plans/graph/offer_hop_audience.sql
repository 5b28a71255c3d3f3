WITH RECURSIVE edges AS MATERIALIZED (
    SELECT pkg1name AS src, pkg2name AS dst FROM related WHERE rn <= 5
),
reached(app, hops, origin) USING KEY (app) AS (
    SELECT pkg, 0, pkg FROM advertised
    UNION ALL
    SELECT dst, min(hops) + 1, min(origin)
    FROM reached JOIN edges ON src = app
    WHERE dst NOT IN (SELECT app FROM recurring.reached)
    GROUP BY dst
)
SELECT aid, hops, origin AS pkg
FROM holdings JOIN reached ON app = holdings.pkg
QUALIFY row_number() OVER (PARTITION BY aid ORDER BY hops, origin) = 1
