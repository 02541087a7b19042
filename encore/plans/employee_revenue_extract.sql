-- Revenue per employee from the invoices of the shoppers they support.
WITH inv AS (
  SELECT DISTINCT invoice_id, customer_id, total FROM invoice
),
per_rep AS (
  SELECT s.support_rep_id, count(*) AS n, sum(i.total) AS rev
  FROM inv i JOIN shopper s ON s.customer_id = i.customer_id
  GROUP BY s.support_rep_id
),
sex AS (
  SELECT employee_id, arg_max(sex, list_no) AS sex FROM sex_list GROUP BY employee_id
)
SELECT e.employee_id,
       e.first_name AS employee_first_name,
       e.last_name AS employee_last_name,
       coalesce(x.sex, 'Unknown') AS sex,
       e.hire_date AS employee_hire_date,
       e.birth_date AS employee_birth_date,
       CAST(date_part('year', DATE '2025-01-21') - date_part('year', e.birth_date)
            - CASE WHEN e.birth_date + to_years(CAST(date_part('year', DATE '2025-01-21') - date_part('year', e.birth_date) AS INTEGER)) > DATE '2025-01-21' THEN 1 ELSE 0 END AS INTEGER) AS employee_age,
       e.reports_to,
       e.title AS employee_role,
       CAST(coalesce(r.n, 0) AS BIGINT) AS total_invoices,
       CAST(r.rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(CAST(CASE WHEN r.n > 0 THEN sign(r.rev) * ((abs(CAST(r.rev * 100 AS HUGEINT)) * 10000) // r.n) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) AS avg_revenue
FROM employee e
LEFT JOIN per_rep r ON r.support_rep_id = e.employee_id
LEFT JOIN sex x ON x.employee_id = e.employee_id
ORDER BY total_revenue DESC NULLS LAST, e.employee_id
