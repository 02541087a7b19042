-- Box-plot figures of total revenue over all employees.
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
q AS (
  SELECT count(*) AS n, quantile_cont(total_revenue, 0.25) AS q1, quantile_cont(total_revenue, 0.5) AS med,
         quantile_cont(total_revenue, 0.75) AS q3
  FROM features
),
w AS (
  SELECT min(f.total_revenue) FILTER (WHERE f.total_revenue >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lw,
         max(f.total_revenue) FILTER (WHERE f.total_revenue <= q.q3 + 1.5 * (q.q3 - q.q1)) AS uw
  FROM features f, q
)
SELECT 'total_revenue' AS feature, q.n, q.q1, q.med AS median, q.q3, w.lw AS lower_whisker, w.uw AS upper_whisker,
       (SELECT count(*) FROM features f WHERE f.total_revenue < w.lw OR f.total_revenue > w.uw) AS outliers
FROM q, w
