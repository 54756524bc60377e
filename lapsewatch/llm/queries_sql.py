"""DuckDB queries over ``documents`` that reproduce the corpus job outputs expressible in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWERCASE_WORDS_SQL = f"(SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents)"

SIMILARITY_CLASSES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1), lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM {_LOWERCASE_WORDS_SQL} WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle) WHERE a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached WHERE doc_id = documents.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE doc_id = documents.doc_id) AS n_links
FROM documents"""

TEXT_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
        unnest(list_transform(range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' '))) AS passage
    FROM texts),
covered AS (
    SELECT doc_id, unnest(range(start, start + 8)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)),
repeats AS (SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)"""
