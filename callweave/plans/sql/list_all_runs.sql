SELECT
    r.run_id,
    row_number() OVER newest_first AS position,
    (row_number() OVER newest_first - 1) // 50 + 1 AS page,
    w.name AS workflow_name,
    w.user_id,
    o.organization_id,
    timezone('UTC', r.created_at) AS created_at
FROM workflow_runs AS r
JOIN workflows AS w USING (workflow_id)
LEFT JOIN organizations AS o ON o.organization_id = w.owner_organization_id
WHERE w.user_id IS NOT NULL
WINDOW newest_first AS (ORDER BY r.created_at DESC, r.run_id DESC)
