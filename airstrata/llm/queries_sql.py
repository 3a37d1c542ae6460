"""Equivalent DuckDB queries for the corpus jobs that can be expressed entirely in SQL."""

REPEATED_PASSAGES = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50),
judged AS (SELECT doc_id, place, doc_id > min(doc_id) OVER (PARTITION BY phrase) AS lost FROM windows),
marked AS (
    SELECT doc_id, place, word,
        coalesce(bool_or(lost) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING), false) AS removed
    FROM words LEFT JOIN judged USING (doc_id, place))
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
