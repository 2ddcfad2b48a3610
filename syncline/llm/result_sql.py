"""DuckDB reference queries over views of the input tables, used to cross-check the corpus job results."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP_SQL = f"""
WITH worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT *, count(*) OVER ahead = 35 AS is_whole, string_agg(word, ' ') OVER ahead AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (SELECT doc_id, place, word, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_cut FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_cut), '')) AS kept_sha256
FROM worded LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

QUALITY_RULES_SQL = rf"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT *, count(*) OVER ahead = 5 AS is_whole, string_agg(word, ' ') OVER ahead AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
judged AS (SELECT doc_id, place, is_whole AND count(*) OVER (PARTITION BY doc_id, passage) > 1 AS repeats FROM windows),
covered AS (
    SELECT doc_id, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS repeats FROM judged
),
pairs AS (SELECT doc_id, word || ' ' || lead(word) OVER (PARTITION BY doc_id ORDER BY place) AS pair FROM places),
pair_uses AS (SELECT doc_id, count(pair) AS uses FROM pairs GROUP BY doc_id, pair),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        length(regexp_replace(body, '[^A-Z]', '', 'g')) AS n_capitals,
        len(list_filter(words, lambda word: regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]'))) AS n_lettered_words,
        (SELECT coalesce(max(uses), 0) FROM pair_uses WHERE pair_uses.doc_id = worded.doc_id) AS top_pair_uses,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(*) FROM covered WHERE covered.doc_id = worded.doc_id AND repeats) AS n_repeat_words
    FROM worded
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND (n_dup_lines <= 2 OR 100 * n_dup_lines <= 30 * n_lines) AND 100 * n_symbols <= 10 * n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AND 2 * n_capitals <= word_chars
        AND 2 * n_lettered_words >= n_words AND (top_pair_uses <= 3 OR 10 * top_pair_uses <= n_words) AS kept
FROM measured
"""

EXACT_DEDUP_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(body) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
WINDOW equal AS (PARTITION BY body)
"""
