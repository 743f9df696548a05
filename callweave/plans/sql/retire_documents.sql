WITH requests AS (
    SELECT revision_id, document_uuid, organization_id
    FROM kb_document_revisions
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY revised_at DESC, revision_id DESC) = 1
        AND NOT is_active
),
stock AS (
    SELECT document_id, document_uuid, organization_id, is_active, coalesce(list_count(chunks), 0) AS chunk_count
    FROM kb_documents
),
remaining AS (
    SELECT organization_id, count(*) AS documents_left, sum(chunk_count)::BIGINT AS chunks_left
    FROM stock ANTI JOIN requests USING (document_uuid, organization_id)
    WHERE is_active
    GROUP BY organization_id
)
SELECT
    revision_id, document_uuid, organization_id, document_id,
    CASE WHEN document_id IS NULL THEN 'not_found' WHEN is_active THEN 'retired' ELSE 'already_inactive' END AS outcome,
    if(is_active, chunk_count, 0) AS chunks_withdrawn,
    coalesce(documents_left, 0) AS documents_left,
    coalesce(chunks_left, 0) AS chunks_left
FROM requests
LEFT JOIN stock USING (document_uuid, organization_id)
LEFT JOIN remaining USING (organization_id)
