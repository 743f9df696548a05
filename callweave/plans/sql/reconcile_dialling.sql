WITH logged AS (
    SELECT run_id, unnest(json_extract(try_cast(logs AS JSON), '$.telephony_status_callbacks[*].call_id')) AS call_id
    FROM workflow_runs
),
reported AS (
    SELECT run_id
    FROM carrier_webhooks
    WHERE kind = 'status'
        AND provider IN ('twilio', 'vobiz', 'plivo', 'vonage', 'telnyx', 'cloudonix', 'ari')
        AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
    UNION
    SELECT run_id FROM logged WHERE json_type(call_id) = 'VARCHAR' AND (call_id ->> '$') <> ''
)
SELECT
    queued_run_id, attempt.campaign_id, attempt.state,
    count(run.run_id) AS run_count,
    count(reported.run_id) AS confirmed_count,
    last(run.run_id ORDER BY run.created_at, run.run_id) AS last_run_id,
    CASE
        WHEN run_count > 1 THEN 'dialled_twice'
        WHEN attempt.state = 'failed' AND confirmed_count = 0 THEN 'dial_failed'
        WHEN run_count = 1 AND attempt.state <> 'processed' THEN 'state_behind'
        WHEN run_count = 0 AND attempt.state = 'processed' THEN 'run_missing'
        WHEN attempt.state = 'processing' THEN 'claimed'
        WHEN confirmed_count < run_count THEN 'unconfirmed'
        WHEN run_count = 1 THEN 'dialled'
        ELSE 'waiting'
    END AS finding
FROM queued_runs AS attempt
LEFT JOIN workflow_runs AS run USING (queued_run_id)
LEFT JOIN reported ON reported.run_id = run.run_id
GROUP BY queued_run_id, attempt.campaign_id, attempt.state
