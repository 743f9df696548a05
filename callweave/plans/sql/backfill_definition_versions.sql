WITH agents AS (
    SELECT
        w.workflow_id,
        w.workflow_configurations,
        w.template_context_variables,
        count(d.version_number) = 0 AS migrates,
        coalesce(if(migrates, max(d.definition_id) FILTER (d.is_current), NULL), w.released_definition_id) AS pointer
    FROM workflows AS w
    JOIN workflow_definitions AS d USING (workflow_id)
    GROUP BY w.workflow_id, w.workflow_configurations, w.template_context_variables, w.released_definition_id
)
SELECT
    d.definition_id,
    if(migrates, if(is_current, 'published', 'legacy'), d.status) AS status,
    if(migrates AND is_current, 1, d.version_number) AS version_number,
    timezone('UTC', if(migrates AND is_current, d.created_at, d.published_at)) AS published_at,
    if(migrates AND is_current, a.workflow_configurations, d.workflow_configurations) AS workflow_configurations,
    if(migrates AND is_current, a.template_context_variables, d.template_context_variables)
        AS template_context_variables,
    pointer IS NOT DISTINCT FROM d.definition_id AS is_released
FROM workflow_definitions AS d
LEFT JOIN agents AS a USING (workflow_id)
