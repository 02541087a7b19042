-- Top of each employee's reporting chain and its distance.
WITH RECURSIVE links AS (
  SELECT e.employee_id AS id, CASE WHEN m.employee_id IS NOT NULL THEN e.reports_to END AS parent
  FROM employee e LEFT JOIN employee m ON m.employee_id = e.reports_to
),
walk(start, node, steps) AS (
  SELECT id, id, 0 FROM links
  UNION ALL
  SELECT w.start, l.parent, w.steps + 1
  FROM walk w JOIN links l ON l.id = w.node
  WHERE l.parent IS NOT NULL AND w.steps < (SELECT count(*) FROM links)
),
tops AS (
  SELECT w.start, w.node, w.steps FROM walk w JOIN links l ON l.id = w.node WHERE l.parent IS NULL
)
SELECT l.id AS employee_id, CAST(t.steps AS INTEGER) AS depth, t.node AS top_manager_id
FROM links l LEFT JOIN tops t ON t.start = l.id
