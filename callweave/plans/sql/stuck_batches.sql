WITH entries AS (
    SELECT campaign_id, (generate_subscripts(logs, 1) - 1)::INT AS position, unnest(logs) AS entry FROM campaigns
),
spans AS (
    SELECT
        campaign_id, position, entry.event, entry.ts,
        epoch_us(coalesce(lead(entry.ts) OVER in_order, TIMESTAMPTZ '2024-04-10 15:00:00+00')) - epoch_us(entry.ts)
            AS open_micros,
        lead(entry.event) OVER in_order AS ended_by
    FROM entries
    WHERE entry.ts IS NOT NULL AND entry.event IN ('batch_scheduled', 'batch_completed', 'batch_failed')
    WINDOW in_order AS (PARTITION BY campaign_id ORDER BY entry.ts, position)
)
SELECT campaign_id, position, timezone('UTC', ts) AS scheduled_at, open_micros / 1e6 AS open_seconds, ended_by
FROM spans
WHERE event = 'batch_scheduled' AND open_micros > 300000000
