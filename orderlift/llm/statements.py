"""DuckDB SQL equivalents of the corpus queries, run against a view named ``documents``."""

from orderlift.llm.quality_rules import STOP_WORDS

QUALITY_VERDICTS_SQL = rf"""
WITH parsed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [x FOR x IN string_split(whole, chr(10))
              IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS MATERIALIZED (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed
), windows AS (
    SELECT *, word = lag(word) OVER text_order AS stutters,
           word || ' ' || lead(word, 1) OVER text_order || ' ' || lead(word, 2) OVER text_order
                || ' ' || lead(word, 3) OVER text_order || ' ' || lead(word, 4) OVER text_order
               AS five_words
    FROM placed
    WINDOW text_order AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows
    QUALIFY count(five_words) OVER (PARTITION BY row_no, five_words) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n_covered
    FROM (SELECT *, unnest(range(5)) AS step FROM repeated)
    GROUP BY row_no
), tallied AS (
    SELECT row_no, count(*) FILTER (stutters) AS n_stutters,
           count(*) FILTER (lower(word) IN {STOP_WORDS}) AS n_stop_words
    FROM windows
    GROUP BY row_no
), counted AS (
    SELECT *, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(whole, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters,
           len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
           coalesce(n_covered, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([x FOR x IN lines IF regexp_matches(x, '^[ \t]*[-*•‣◦] ')]) AS n_bullet_lines,
           len([x FOR x IN lines IF regexp_matches(x, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines
    FROM parsed LEFT JOIN covered USING (row_no) LEFT JOIN tallied USING (row_no)
), judged AS (
    SELECT *, concat_ws(
        ',',
        CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN n_repeat_words > 0.2 * n_words THEN 'repeated_passages' END,
        CASE WHEN word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN n_symbols > 0.1 * n_words THEN 'symbols' END,
        CASE WHEN n_non_letters > 0.5 * word_chars THEN 'few_letters' END,
        CASE WHEN n_capitals > 0.5 * word_chars THEN 'shouting' END,
        CASE WHEN n_stutters > 0.3 * n_words THEN 'stuttering' END,
        CASE WHEN n_words >= 50 AND n_stop_words < 0.04 * n_words THEN 'few_stop_words' END,
        CASE WHEN n_dup_lines > 0.5 * n_lines THEN 'repeated_lines' END,
        CASE WHEN n_words >= 50 AND n_bullet_lines > 0.9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN n_words >= 50 AND n_ellipsis_lines > 0.3 * n_lines THEN 'cut_off_lines' END
    ) AS failed_rules
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR n_repeat_words > 0.2 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
"""
