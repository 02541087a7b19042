-- Revenue of each employee's whole team.
WITH RECURSIVE links AS (
  SELECT e.employee_id AS id, CASE WHEN m.employee_id IS NOT NULL THEN e.reports_to END AS parent
  FROM employee e LEFT JOIN employee m ON m.employee_id = e.reports_to
),
walk(member, leader, steps) AS (
  SELECT id, id, 0 FROM links
  UNION ALL
  SELECT w.member, l.parent, w.steps + 1
  FROM walk w JOIN links l ON l.id = w.leader
  WHERE l.parent IS NOT NULL AND w.steps < (SELECT count(*) FROM links)
),
pairs AS (SELECT DISTINCT member, leader FROM walk),
inv AS (SELECT DISTINCT invoice_id, customer_id, total FROM invoice),
rev AS (
  SELECT s.support_rep_id AS id, sum(i.total) AS revenue
  FROM inv i JOIN shopper s ON s.customer_id = i.customer_id GROUP BY s.support_rep_id
),
teams AS (
  SELECT p.leader, count(*) AS team_size, sum(coalesce(r.revenue, 0)) AS team_revenue
  FROM pairs p LEFT JOIN rev r ON r.id = p.member GROUP BY p.leader
),
direct AS (
  SELECT reports_to, count(*) AS n FROM employee WHERE reports_to <> employee_id GROUP BY reports_to
)
SELECT e.employee_id, coalesce(d.n, 0) AS direct_reports, t.team_size,
       CAST(t.team_revenue AS DECIMAL(20,2)) AS team_revenue
FROM employee e
LEFT JOIN teams t ON t.leader = e.employee_id
LEFT JOIN direct d ON d.reports_to = e.employee_id
