-- People under several employee ids.
SELECT lower(regexp_replace(first_name, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g')) AS first_name, lower(regexp_replace(last_name, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g')) AS last_name, birth_date, hire_date,
       list_sort(list(DISTINCT employee_id)) AS employee_ids, count(DISTINCT employee_id) AS n
FROM employee
GROUP BY lower(regexp_replace(first_name, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g')), lower(regexp_replace(last_name, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\p{Z}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g')), birth_date, hire_date
HAVING count(DISTINCT employee_id) >= 2
