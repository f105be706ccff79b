WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(
        range(32),
        lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[5 * n + 1:5 * n + 5])::INT]
    ), '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
