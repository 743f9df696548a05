WITH activity AS (
    SELECT DISTINCT webhook_id, campaign_id, ts
    FROM carrier_webhooks
    JOIN workflow_runs USING (run_id)
    JOIN campaigns USING (campaign_id)
    WHERE kind = 'status' AND campaigns.state = 'running'
),
gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY campaign_id ORDER BY ts) >= INTERVAL 1 HOUR AS after_gap
    FROM activity
),
spells AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY campaign_id ORDER BY ts) AS spell
    FROM gaps
)
SELECT
    campaign_id,
    timezone('UTC', min(ts)) AS first_at,
    timezone('UTC', max(ts)) AS last_at,
    count(*) AS webhook_count,
    spell = max(spell) OVER (PARTITION BY campaign_id)
        AND max(ts) <= TIMESTAMPTZ '2024-04-10 15:00:00+00' - INTERVAL 1 HOUR
        AND campaign_id NOT IN (SELECT campaign_id FROM queued_runs WHERE state IN ('queued', 'processing'))
        AS completes
FROM spells
GROUP BY campaign_id, spell
