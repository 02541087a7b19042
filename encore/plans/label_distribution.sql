-- Cohort employees per performance class.
WITH inv AS (SELECT DISTINCT invoice_id, customer_id, total FROM invoice),
per_rep AS (
  SELECT s.support_rep_id, count(*) AS n, sum(i.total) AS rev
  FROM inv i JOIN shopper s ON s.customer_id = i.customer_id
  GROUP BY s.support_rep_id
),
x AS (
  SELECT e.employee_id, e.title AS employee_role, e.hire_date, e.reports_to,
         CAST(date_part('year', DATE '2025-01-21') - date_part('year', e.birth_date)
              - CASE WHEN e.birth_date + to_years(CAST(date_part('year', DATE '2025-01-21') - date_part('year', e.birth_date) AS INTEGER)) > DATE '2025-01-21' THEN 1 ELSE 0 END AS INTEGER) AS employee_age,
         coalesce(r.n, 0) AS total_invoices, r.rev AS total_revenue,
         CASE WHEN r.n > 0 THEN sign(r.rev) * ((abs(CAST(r.rev * 100 AS HUGEINT)) * 10000) // r.n) / 1000000.0 END AS avg_revenue
  FROM employee e LEFT JOIN per_rep r ON r.support_rep_id = e.employee_id
),
tf AS (
  SELECT employee_id, employee_role, employee_age,
         (DATE '2025-01-21' - hire_date) / 365.0 AS t, coalesce(reports_to, 0) AS reports_to,
         total_invoices, coalesce(CAST(total_revenue AS DOUBLE), 0.0) AS total_revenue,
         coalesce(round_even(CAST(avg_revenue AS DOUBLE), 2), 0.0) AS avg_revenue
  FROM x
),
features AS (
  SELECT employee_id, employee_role, employee_age, CAST(round_even(t, 0) AS INTEGER) AS tenure,
         CAST(reports_to AS BIGINT) AS reports_to, CAST(total_invoices AS BIGINT) AS total_invoices,
         total_revenue, avg_revenue,
         CASE WHEN t <> 0 THEN round_even(total_revenue / t, 2) END AS annual_revenue
  FROM tf
),
cohort AS (
  SELECT employee_id, employee_age, tenure, total_invoices, total_revenue, avg_revenue, annual_revenue
  FROM features WHERE employee_role = 'Sales Support Agent' AND employee_id NOT IN (3, 4, 5)
),
ordered AS (SELECT total_revenue, row_number() OVER (ORDER BY total_revenue) - 1 AS pos,
                   count(*) OVER () AS n FROM cohort),
edges AS (
  SELECT max(CASE WHEN pos = (n - 1) // 3 THEN total_revenue END) AS e1,
         max(CASE WHEN pos = 2 * (n - 1) // 3 THEN total_revenue END) AS e2
  FROM ordered
),
labelled AS (
  SELECT c.*, CAST(CASE WHEN c.total_revenue > e.e1 THEN 1 ELSE 0 END
                   + CASE WHEN c.total_revenue > e.e2 THEN 1 ELSE 0 END AS INTEGER) AS code
  FROM cohort c, edges e
)
SELECT code AS performance_label_encoded,
       CASE code WHEN 0 THEN 'Low Performer' WHEN 1 THEN 'Average Performer' ELSE 'High Performer' END AS performance_label,
       count(*) AS n
FROM labelled GROUP BY code
