WITH RECURSIVE libraries AS (
    SELECT aid, list(DISTINCT neighbor) AS games FROM list_matches GROUP BY aid
),
picks(pick, pkgname, added_users, total_users, picked) AS (
    SELECT 0, '', CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST([] AS VARCHAR[])
    UNION ALL
    (SELECT pick + 1, game, count(*), total_users + count(*), list_append(picked, game)
     FROM (SELECT pick, total_users, picked, unnest(games) AS game
           FROM picks JOIN libraries ON NOT list_has_any(games, picked)
           WHERE pick < 20)
     GROUP BY pick, total_users, picked, game
     ORDER BY count(*) DESC, game LIMIT 1)
)
SELECT pick, pkgname, added_users, total_users FROM picks WHERE pick > 0
