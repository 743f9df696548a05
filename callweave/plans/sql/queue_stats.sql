SELECT
    campaign_id,
    count(q.queued_run_id) AS attempts,
    count(*) FILTER (q.state = 'queued') AS queued,
    count(*) FILTER (q.state = 'processing') AS processing,
    count(*) FILTER (q.state = 'processed') AS processed,
    count(*) FILTER (q.state = 'failed') AS failed,
    count(*) FILTER (q.state = 'queued' AND q.scheduled_for <= TIMESTAMPTZ '2024-04-10 15:00:00+00') AS retries_due,
    count(*) FILTER (q.state = 'queued' AND q.scheduled_for > TIMESTAMPTZ '2024-04-10 15:00:00+00') AS retries_waiting
FROM campaigns
LEFT JOIN queued_runs AS q USING (campaign_id)
GROUP BY campaign_id
