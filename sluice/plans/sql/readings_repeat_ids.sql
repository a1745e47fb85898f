-- Reading ids exported more than once, with their copy count.
SELECT id, count(*) AS copies FROM readings GROUP BY id HAVING count(*) >= 2
