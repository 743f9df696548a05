SELECT
    definition_id,
    workflow_id,
    (row_number() OVER (PARTITION BY workflow_id ORDER BY version_number DESC NULLS LAST, definition_id DESC))::INT
        AS position,
    status,
    version_number,
    (SELECT coalesce(max(version_number), 0) + 1 FROM workflow_definitions AS other
     WHERE other.workflow_id = d.workflow_id) AS next_version
FROM workflow_definitions AS d
WHERE workflow_id IS NOT NULL AND status IN ('draft', 'published', 'archived')
