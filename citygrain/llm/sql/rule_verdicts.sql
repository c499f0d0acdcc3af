WITH texts AS (
    SELECT doc_id,
           coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1)
), measured AS (
    SELECT *,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(DISTINCT place) FROM repeated WHERE repeated.doc_id = texts.doc_id) AS n_repeat_words
    FROM texts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed
           AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 12 * n_words
           AND 2 * n_dup_lines <= len(lines)
           AND 5 * len(regexp_extract_all(body, '\p{Lu}')) <= 2 * word_chars
           AND 5 * len(regexp_extract_all(body, '[0-9]')) <= 2 * word_chars
           AND 2 * len(regexp_extract_all(body, '(?m)(\.\.\.|…) ?\r?$')) <= greatest(len(lines), 4)
           AND NOT contains(lower(body), 'lorem ipsum') AS kept
FROM measured
