WITH counts AS (
    SELECT pkg, kind, count(*) AS everyone,
           nullif(count(*) FILTER (aid IN (SELECT aid FROM waves WHERE wave = 200)), 0) AS audience
    FROM ad_events GROUP BY pkg, kind
)
SELECT o.pkg, c.everyone / s.everyone AS ctr_all, i.everyone / c.everyone AS cvr_all,
       c.audience / s.audience AS ctr_audience, i.audience / c.audience AS cvr_audience
FROM advertised o
LEFT JOIN counts s ON s.pkg = o.pkg AND s.kind = 'show'
LEFT JOIN counts c ON c.pkg = o.pkg AND c.kind = 'click'
LEFT JOIN counts i ON i.pkg = o.pkg AND i.kind = 'install'
