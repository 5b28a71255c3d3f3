SELECT pkg1, pkg2, row_pairs, users, pair_sum, num1, num2, value, most / pair_sum AS top_user_share
FROM scored_pairs
JOIN (SELECT pkg1, pkg2, count(*) AS users, max(total) AS most
      FROM (SELECT aid, pkg1, pkg2, sum(contribution) AS total FROM run_pairs GROUP BY ALL)
      GROUP BY ALL) USING (pkg1, pkg2)
