SELECT *, 2 * stddev_samp(count_all_access) OVER () AS cutoff
FROM user_features
QUALIFY count_all_access > cutoff
