SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to,
    NULL::VARCHAR AS error
FROM (
    SELECT page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_id,
        payload_bytes >= 100 AND page_id > first_id AS is_revisit
    FROM pages
)
