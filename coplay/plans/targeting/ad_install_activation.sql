SELECT pkg, count(*) AS installers,
       count(*) FILTER (first_run < installed) AS reinstallers,
       count(*) FILTER (first_run >= installed) AS activated,
       activated / nullif(installers - reinstallers, 0) AS activation_rate
FROM (SELECT aid, pkg, min(dt) AS installed FROM ad_installs JOIN advertised USING (pkg)
      WHERE aid IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT aid, pkgname AS pkg, min(dt) AS first_run FROM app_runs GROUP BY ALL)
    USING (aid, pkg)
GROUP BY pkg
