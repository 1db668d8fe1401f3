"""DuckDB SQL reference queries for the corpus jobs, computed without hash keys, sketches or prefilters."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = "coalesce(text, '')"
_SPACE = r"\x20\x09-\x0D"
_LOWER_WORDS = f"regexp_extract_all({_LOWER.format(_TEXT)}, '[^{_SPACE}]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER.format(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

LINE_DEDUP = f"""
WITH split AS (SELECT doc_id, string_split({_TEXT}, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, {_LOWER.format(f"regexp_replace(line, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')")} AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
),
shared AS (SELECT key, true AS dropped FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN shared USING (key) GROUP BY doc_id
"""

NEAR_DEDUP = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingles
    FROM worded
),
members AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER same, page_id) END AS refers_to
    FROM payloads WINDOW same AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""

DECONTAMINATION = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS n FROM benchmark
),
windows AS (
    SELECT item, n, unnest(list_transform(range(1, len(words) - n + 2), lambda i: words[i:i + n - 1])) AS passage
    FROM items WHERE n > 0
),
worded AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
        unnest(list_transform(range(1, len(words) - n + 2), lambda i: words[i:i + n - 1])) AS passage
    FROM worded, (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS found
    FROM (SELECT doc_id, item, unnest(range(start, start + n)) AS place FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
"""

# The columns of ``lm_scoring`` that do not depend on the byte-level model.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, '')) AS token FROM documents JOIN split USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""

# The columns of ``quality_rules`` that do not depend on the current policy.
QUALITY_MEASUREMENTS = f"""
WITH parsed AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, '[^{_SPACE}]+') AS words,
        list_filter(string_split({_TEXT}, chr(10)), lambda line: regexp_matches(line, '[^{_SPACE}]')) AS lines,
        len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
triples AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS triple
    FROM parsed
),
repeats AS (
    SELECT doc_id, unnest([start, start + 1, start + 2]) AS place
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1)
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parsed LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS n_covered FROM repeats GROUP BY doc_id) USING (doc_id)
"""

PERIODIC_RUNS = f"""
WITH worded AS (SELECT doc_id, regexp_extract_all({_TEXT}, '[^{_SPACE}]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded),
grams AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER six AS gram FROM placed
    WINDOW six AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
    QUALIFY count(*) OVER six = 6
),
matches AS (
    SELECT doc_id, a.place, b.place - a.place AS lag,
        a.place - row_number() OVER (PARTITION BY doc_id, b.place - a.place ORDER BY a.place) AS island
    FROM grams a JOIN grams b USING (doc_id, gram) WHERE a.place < b.place
),
stretches AS (
    SELECT doc_id, lag, min(place) AS start, count(*) + 5 + lag AS n FROM matches GROUP BY doc_id, lag, island
),
runs AS (SELECT doc_id, start, n, min(lag) AS period FROM stretches WHERE n >= greatest(12, 2 * lag) GROUP BY ALL),
summary AS (
    SELECT doc_id, count(*) AS n_runs, first([start, n, period] ORDER BY n DESC, start, period) AS longest,
        string_agg(start || ',' || n || ',' || period || chr(10), '' ORDER BY start, period) AS listed
    FROM runs GROUP BY doc_id
),
kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS collapsed
    FROM placed
    ANTI JOIN (SELECT doc_id, unnest(range(start + period, start + n)) AS place FROM runs) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(summary.n_runs, 0) AS n_runs, longest[1] AS start, longest[2] AS length, longest[3] AS period,
    1000 * longest[2] // longest[3] AS exponent_milli, sha256(coalesce(listed, '')) AS runs_sha256,
    sha256(coalesce(collapsed, '')) AS collapsed_sha256
FROM documents LEFT JOIN summary USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

EMBEDDING_DEDUP = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a, usable b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
),
reach AS (SELECT vec_id, vec_id AS other FROM embeddings UNION SELECT vec_id, b FROM reach JOIN links ON a = other)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(other) AS component_id FROM reach GROUP BY vec_id)
"""
