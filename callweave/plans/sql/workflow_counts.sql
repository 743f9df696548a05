WITH owned AS (SELECT * FROM workflows WHERE organization_id IS NOT NULL)
SELECT organization_id, 'status' AS measure, status AS item, count(*) AS total FROM owned GROUP BY ALL
UNION ALL
SELECT organization_id, 'all', 'all', count(*) FROM owned GROUP BY ALL
UNION ALL
SELECT organization_id, 'folder', coalesce(folder_id::VARCHAR, 'none'), count(*)
FROM owned WHERE status = 'active' GROUP BY ALL
UNION ALL
SELECT organization_id, 'runs', workflow_id::VARCHAR, count(run_id)
FROM owned LEFT JOIN workflow_runs USING (workflow_id) GROUP BY ALL
