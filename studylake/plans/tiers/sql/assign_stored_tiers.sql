SELECT user_key, count_all_access, prediction, tier,
       abs(count_all_access - center)::DOUBLE AS distance
FROM tiered_users
