"""DuckDB reference implementations of the corpus queries expressible in SQL, used as test oracles on small tables."""

PAGE_ARCHIVE = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

SHINGLE_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM worded WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sizes
JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT a AS doc_id, count(*) AS n_links FROM links GROUP BY a) USING (doc_id)
"""

VECTOR_CLASSES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.label = y.label AND x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.98
), reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT vec_id, b FROM reach JOIN links ON a = other
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(other) AS component_id FROM reach GROUP BY vec_id)
LEFT JOIN (SELECT a AS vec_id, count(*) AS n_links FROM links GROUP BY a) USING (vec_id)
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failing AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic, list_filter([
        if(len(words) < 200, 'A', NULL),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', NULL),
        if(regexp_matches(text, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', NULL)
    ], lambda name: name IS NOT NULL) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), names AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name
), orders AS (
    SELECT [a.name, b.name, c.name, d.name, e.name] AS applied FROM names a, names b, names c, names d, names e
    WHERE len(list_distinct(applied)) = 5
), fates AS (
    SELECT *, applied[step] AS filter_name, list_contains(fails, applied[step]) AS fails_here,
        list_has_any(fails, applied[:step - 1]) AS is_gone
    FROM failing, orders, range(1, 6) steps(step)
), counted AS (
    SELECT part, array_to_string(applied, '') AS filter_order, step::INT AS step, filter_name,
        count(*) FILTER (NOT is_gone AND NOT fails_here) AS kept,
        count(*) FILTER (NOT is_gone AND fails_here) AS removed,
        count(*) FILTER (is_gone AND fails_here) AS redundant,
        count(*) FILTER (fails_here AND len(fails) = 1) AS unique_fails,
        count(*) FILTER (NOT is_gone AND fails_here AND good) AS good_lost,
        count(*) FILTER (NOT is_gone AND fails_here AND toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (filter_name), (sum(removed) OVER (PARTITION BY part, filter_name))::BIGINT AS shapley, filter_name
FROM counted
"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens, len(tokens) AS n,
        list_transform([1, 9, 17, 25], lambda start: ('0x' || sha256('42:' || doc_id)[start:start + 7])::BIGINT) AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(tokens[:low], ''), '') AS prefix,
        coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(tokens[high + 1:], ''), '') AS suffix,
        CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(prefix)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
"""
