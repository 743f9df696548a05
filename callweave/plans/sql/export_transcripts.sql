WITH utterances AS (
    SELECT DISTINCT
        run_id, seq,
        timezone('UTC', coalesce(payload.spoken_at, ts)) AS spoken_time,
        if(event_type = 'rtf-bot-text', 'assistant', 'user') AS speaker,
        coalesce(payload.text, '') AS text
    FROM run_events
    WHERE event_type = 'rtf-bot-text' OR (event_type = 'rtf-user-transcription' AND payload.final)
)
SELECT
    run_id,
    'transcripts/' || run_id || '.txt' AS file_key,
    count(*) AS line_count,
    string_agg(
        strftime(spoken_time, '[%Y-%m-%dT%H:%M:%S.%f+00:00] ') || speaker || ': ' || text || chr(10), ''
        ORDER BY spoken_time, seq
    ) AS transcript
FROM utterances
GROUP BY run_id
