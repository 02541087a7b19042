-- Every employee's sex from the id lists; the highest list wins.
SELECT e.employee_id, coalesce(x.sex, 'Unknown') AS sex
FROM employee e
LEFT JOIN (SELECT employee_id, arg_max(sex, list_no) AS sex FROM sex_list GROUP BY employee_id) x
  ON x.employee_id = e.employee_id
