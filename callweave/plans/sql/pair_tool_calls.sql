WITH tools AS (
    SELECT DISTINCT
        run_id, seq, event_type = 'rtf-function-call-start' AS is_start,
        {'spoken': coalesce(payload.spoken_at, ts), 'seq': seq} AS place,
        payload.tool_call_id, payload.function_name, payload.arguments, payload.result
    FROM run_events
    WHERE event_type IN ('rtf-function-call-start', 'rtf-function-call-end')
),
ends AS (
    SELECT e.run_id, e.seq, e.place, e.result, coalesce(arg_max(s.seq, s.place), e.seq) AS call_seq
    FROM tools AS e
    LEFT JOIN tools AS s
        ON s.is_start AND s.run_id = e.run_id AND s.tool_call_id = nullif(e.tool_call_id, '') AND s.place < e.place
    WHERE NOT e.is_start
    GROUP BY e.run_id, e.seq, e.place, e.result
),
last_ends AS (SELECT * FROM ends QUALIFY row_number() OVER (PARTITION BY run_id, call_seq ORDER BY place DESC) = 1)
SELECT
    t.run_id,
    t.seq,
    t.tool_call_id,
    coalesce(nullif(t.function_name, ''), 'tool') AS function_name,
    if(e.seq IS NULL, 'running', 'completed') AS status,
    if(t.is_start, t.arguments, NULL) AS arguments,
    e.seq AS end_seq,
    e.result
FROM tools AS t
LEFT JOIN last_ends AS e ON e.run_id = t.run_id AND e.call_seq = t.seq
WHERE t.is_start OR e.seq IS NOT NULL
