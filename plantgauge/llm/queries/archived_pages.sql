WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM pages
), grouped AS (
    SELECT *, nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        [('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    refers_to
FROM grouped
