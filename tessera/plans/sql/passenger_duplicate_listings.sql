SELECT min(passenger_id) AS first_id, count(*) AS n, list_sort(list(passenger_id)) AS ids
FROM passengers
GROUP BY survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
HAVING count(*) >= 2
