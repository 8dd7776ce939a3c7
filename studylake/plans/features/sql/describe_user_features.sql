SELECT feature, count(n) AS users, avg(n) AS mean_value, stddev_samp(n) AS std_value,
       min(n) AS min_value, quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50,
       quantile_cont(n, 0.75) AS p75, max(n) AS max_value
FROM unnest(['disciplina', 'arquivo', 'count_all_access']) t(feature)
LEFT JOIN (
    FROM user_features UNPIVOT (n FOR feature IN (disciplina, arquivo, count_all_access))
) USING (feature)
GROUP BY feature
