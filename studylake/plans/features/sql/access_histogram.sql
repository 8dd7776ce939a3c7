WITH kept AS (
    SELECT count_all_access AS n FROM user_features
    QUALIFY n <= 2 * stddev_samp(n) OVER ()
),
span AS (
    SELECT min(n) - if(min(n) = max(n), 0.5, 0) AS low, max(n) + if(min(n) = max(n), 0.5, 0) AS high
    FROM kept HAVING count(*) > 0
)
SELECT bin::INTEGER AS bin,
       (low + bin * (high - low) / 30)::DOUBLE AS bin_low,
       (low + (bin + 1) * (high - low) / 30)::DOUBLE AS bin_high,
       (SELECT count(*) FROM kept
        WHERE (n - low) * 30 >= bin * (high - low)
          AND ((n - low) * 30 < (bin + 1) * (high - low) OR bin = 29)) AS users
FROM span, range(30) t(bin)
