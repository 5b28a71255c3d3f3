WITH sizes AS (
    SELECT gp, CAST(count(*) AS DOUBLE) AS num FROM counting_rows GROUP BY gp
)
SELECT s.*, log10(pair_sum / sqrt(a.num * b.num)) AS value
FROM (SELECT gp1, gp2, count(*) AS row_pairs, count(DISTINCT aid) AS users,
             sum(contribution) AS pair_sum
      FROM run_pairs WHERE pkg1 <> pkg2 GROUP BY ALL) s
JOIN sizes a ON a.gp = gp1
JOIN sizes b ON b.gp = gp2
