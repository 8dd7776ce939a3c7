SELECT * FROM user_features ORDER BY user_key LIMIT 10
