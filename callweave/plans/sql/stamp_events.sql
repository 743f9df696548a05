WITH conversation AS (
    SELECT DISTINCT
        run_id, seq, event_type, payload.final,
        coalesce(payload.spoken_at, ts) AS spoken_time,
        CASE WHEN event_type = 'rtf-node-transition' AND payload.node_id <> ''
            THEN {'id': payload.node_id, 'name': payload.node_name} END AS entered
    FROM run_events
    WHERE starts_with(event_type, 'rtf-')
)
SELECT
    run_id,
    seq,
    event_type,
    (count(*) FILTER (event_type = 'rtf-user-transcription' AND final) OVER emitted)::INT AS turn,
    (last_value(entered IGNORE NULLS) OVER emitted).id AS node_id,
    (last_value(entered IGNORE NULLS) OVER emitted).name AS node_name,
    timezone('UTC', spoken_time) AS spoken_time,
    (row_number() OVER (PARTITION BY run_id ORDER BY conversation.spoken_time, seq) - 1)::INT AS position
FROM conversation
WINDOW emitted AS (PARTITION BY run_id ORDER BY seq)
