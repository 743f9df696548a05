SELECT
    c.organization_id,
    row_number() OVER (PARTITION BY c.organization_id ORDER BY c.created_at DESC, c.campaign_id DESC) AS position,
    c.campaign_id,
    c.name,
    c.state,
    w.name AS workflow_name,
    (SELECT count(*) FROM queued_runs AS q WHERE q.campaign_id = c.campaign_id) AS attempt_count,
    (SELECT count(*) FROM queued_runs AS q WHERE q.campaign_id = c.campaign_id AND q.state = 'processed')
        AS executed_count
FROM campaigns AS c
LEFT JOIN workflows AS w USING (workflow_id)
