WITH listed AS (
    SELECT organization_id, (generate_subscripts(recordings, 1) - 1)::INT AS position, unnest(recordings) AS r
    FROM organizations
)
SELECT organization_id, position, r.recording_id AS alias_id, first_value(r.recording_id) OVER same AS canonical_id
FROM listed
WHERE r.is_active AND r.recording_id || r.transcript || r.tts_provider || r.tts_model || r.tts_voice_id IS NOT NULL
WINDOW same AS (
    PARTITION BY organization_id, r.transcript, r.tts_provider, r.tts_model, r.tts_voice_id
    ORDER BY r.created_at NULLS LAST, position
)
QUALIFY row_number() OVER same > 1
