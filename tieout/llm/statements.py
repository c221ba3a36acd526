"""DuckDB SQL equivalents of the queries that can be expressed in plain SQL."""

QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM phrases QUALIFY count(phrase) OVER (PARTITION BY row_id, phrase) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS n_covered FROM repeated, range(3) AS steps (step) GROUP BY row_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR n_repeat_words > 0.5 * n_words AS base_failed,
       NOT base_failed
           AND n_dup_lines <= 0.5 * len(lines)
           AND n_symbols <= 0.1 * n_words
           AND len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) <= 0.4 * word_chars
           AND len(regexp_extract_all(body, '\p{Lu}')) <= 0.5 * word_chars
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM split LEFT JOIN covered USING (row_id)
"""
