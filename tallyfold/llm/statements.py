"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. They use brute force, without indexes."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id::TEXT AS item_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), words AS (
    SELECT doc_id, item_id, words, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS width, array_to_string(words[place : place + width - 1], ' ') AS phrase
    FROM words WHERE doc_id IS NULL AND place + width - 1 <= len(words)
), phrases AS (
    SELECT doc_id, place, width, array_to_string(words[place : place + width - 1], ' ') AS phrase
    FROM words, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM phrases NATURAL JOIN windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""

URL_VERDICTS_SQL = r"""
WITH urls AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           part.path AS path, lower(part.host || part.path || part.rest) AS address
    FROM (
        SELECT page_id,
               regexp_extract(coalesce(url, ''), '(?s)://([^/?#]*)([^?#]*)(.*)', ['host', 'path', 'rest']) AS part
        FROM pages
    )
), sites(verdict, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), patterns(verdict, pattern, regex) AS (
    SELECT if(word LIKE '%-%', 'allow', 'block'), word, '(^|[^a-z0-9])' || word || '($|[^a-z0-9])'
    FROM unnest([
        'casino', 'poker', 'bets', 'betting', 'pills', 'viagra', 'adult', 'porn', 'xxx', 'spam',
        'adult-education', 'young-adult', 'anti-spam'
    ]) AS words(word)
    UNION ALL
    SELECT 'block', * FROM (
        VALUES ('||ads.', '^([^/?#]*\.)?ads\.'), ('||ads-*', '^([^/?#]*\.)?ads-'), ('/adserver/', '/adserver/'),
               ('/banner/*.gif', '(?s)/banner/.*\.gif($|[^a-z0-9])'), ('/login^', '/login($|[^\w.%-])'),
               ('/wp-login.php', '/wp-login\.php($|[^a-z0-9])'), ('/cart^', '/cart($|[^\w.%-])'),
               ('/checkout^', '/checkout($|[^\w.%-])'), ('?replytocom=', '\?replytocom='),
               ('.exe|', '\.exe$'), ('.apk|', '\.apk$'), ('.torrent|', '\.torrent$')
    )
), by_site AS (
    SELECT page_id, arg_max(site || prefix, len(site || prefix)) AS rule,
           arg_max(verdict, len(site || prefix)) AS verdict
    FROM urls JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    GROUP BY page_id
), by_pattern AS (
    SELECT DISTINCT ON (page_id) page_id, verdict, pattern
    FROM urls JOIN patterns ON regexp_matches(address, regex) ANTI JOIN by_site USING (page_id)
    ORDER BY page_id, verdict, len(pattern) DESC, pattern DESC
)
SELECT page_id, host, path, rule, coalesce(by_site.verdict, by_pattern.verdict, 'allow') AS verdict, pattern
FROM urls LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
"""
