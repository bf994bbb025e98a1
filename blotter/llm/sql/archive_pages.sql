WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    -- Every five hexadecimal digits make four of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(hex, 1 + 5 * (i // 4), 5))::INT >> (15 - 5 * (i % 4))) % 32
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = first_page, 'response', 'revisit') AS record_type,
    nullif(first_page, page_id) AS refers_to,
    coalesce(nullif(url, ''), 'about:blank') AS url
FROM payloads
