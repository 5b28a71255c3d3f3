SELECT aid, count(*) AS game_rows, count(*) FILTER (usable) AS usable_rows,
       CASE WHEN aid IS NULL THEN 'anonymous' WHEN count(*) = 1 THEN 'single'
            WHEN count(*) < 50 THEN 'active' WHEN count(*) = 50 THEN 'boundary'
            ELSE 'heavy' END AS band,
       CASE WHEN band = 'active' AND usable_rows > 0 THEN 1 / log10(1 + usable_rows) END AS damping
FROM game_rows
GROUP BY aid
