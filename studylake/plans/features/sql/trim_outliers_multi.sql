SELECT * FROM user_features
QUALIFY disciplina <= 2 * stddev_samp(disciplina) OVER ()
    AND arquivo <= 2 * stddev_samp(arquivo) OVER ()
    AND count_all_access <= 2 * stddev_samp(count_all_access) OVER ()
