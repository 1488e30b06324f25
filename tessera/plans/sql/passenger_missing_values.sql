SELECT 'passenger_id' AS "column", count(*) FILTER (WHERE passenger_id IS NULL) AS n_null, 0::BIGINT AS n_invalid FROM passengers
UNION ALL SELECT 'survived', count(*) FILTER (WHERE survived IS NULL), count(*) FILTER (WHERE survived NOT IN (0, 1)) FROM passengers
UNION ALL SELECT 'pclass', count(*) FILTER (WHERE pclass IS NULL), count(*) FILTER (WHERE pclass NOT IN (1, 2, 3)) FROM passengers
UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL), 0 FROM passengers
UNION ALL SELECT 'sex', count(*) FILTER (WHERE sex IS NULL), count(*) FILTER (WHERE sex NOT IN ('male', 'female')) FROM passengers
UNION ALL SELECT 'age', count(*) FILTER (WHERE age IS NULL), count(*) FILTER (WHERE age < 0) FROM passengers
UNION ALL SELECT 'sibsp', count(*) FILTER (WHERE sibsp IS NULL), count(*) FILTER (WHERE sibsp < 0) FROM passengers
UNION ALL SELECT 'parch', count(*) FILTER (WHERE parch IS NULL), count(*) FILTER (WHERE parch < 0) FROM passengers
UNION ALL SELECT 'ticket', count(*) FILTER (WHERE ticket IS NULL), 0 FROM passengers
UNION ALL SELECT 'fare', count(*) FILTER (WHERE fare IS NULL), count(*) FILTER (WHERE fare < 0) FROM passengers
UNION ALL SELECT 'cabin', count(*) FILTER (WHERE cabin IS NULL), 0 FROM passengers
UNION ALL SELECT 'embarked', count(*) FILTER (WHERE embarked IS NULL), count(*) FILTER (WHERE embarked NOT IN ('C', 'Q', 'S')) FROM passengers
