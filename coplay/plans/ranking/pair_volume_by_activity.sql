SELECT n, count(*) AS users, CAST(sum(m * (m - 1) // 2) AS BIGINT) AS row_pairs,
       CAST(sum(sum(m * (m - 1) // 2)) OVER (ORDER BY n) AS BIGINT) AS running_pairs,
       n BETWEEN 2 AND 49 AS in_band
FROM (SELECT count(*) AS n, count(*) FILTER (usable) AS m
      FROM game_rows WHERE aid IS NOT NULL GROUP BY aid)
GROUP BY n
