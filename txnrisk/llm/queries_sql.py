"""Plain DuckDB statements of the corpus results that SQL can state. The tests compare the queries with them."""

BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM worded JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS position
    FROM stretches JOIN windows USING (size, phrase)
), found AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found ON id = doc_id WHERE NOT is_item
"""

STRONGEST_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest(flatten(list_transform([1, 2, 3], lambda size: list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' '))))) AS phrase
    FROM pieces
), frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM occurrences GROUP BY lang, phrase HAVING a >= 10
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent)
), scored AS (
    SELECT c.lang, c.phrase, c.a, h.a AS l, t.a AS r,
           (1000000::HUGEINT * c.a * c.a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c JOIN frequent h ON (h.lang, h.phrase) = (c.lang, head)
                JOIN frequent t ON (t.lang, t.phrase) = (c.lang, tail)
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), around AS (
    SELECT lang, unnest([head, tail]) AS phrase, a AS longer FROM cuts
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored s JOIN sizes USING (lang)
WHERE NOT EXISTS (FROM around o WHERE o.lang = s.lang AND o.phrase = s.phrase AND 100 * longer >= 50 * s.a)
QUALIFY rank <= 2000
"""
