WITH split AS (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
),
windows AS (
    SELECT row_no, unnest([
        {'first': first, 'phrase': array_to_string(words[first:first + 4], ' ')}
        FOR first IN range(1, len(words) - 3)
    ], recursive := true)
    FROM split
),
repeats AS (
    SELECT row_no, count(DISTINCT word_no) AS words_in_repeats
    FROM (
        SELECT row_no, unnest(range(first, first + 5)) AS word_no
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1)
    )
    GROUP BY row_no
),
counts AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len([word FOR word IN words IF lower(word) IN string_split(
            'a and are as at be by for from have in is it of on that the this to was with '
            || 'als auf das dem den der des die ein eine für im ist mit nicht sich und von zu '
            || 'au avec dans de du en est et la le les par pas pour que qui sur un une '
            || 'al con del el es las lo los no para por se su una y', ' '
        )]) AS n_stop_words,
        coalesce(words_in_repeats, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•][\s\v]')]) AS n_bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipses
    FROM split LEFT JOIN repeats USING (row_no)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND n_symbols <= 0.1 * n_words
        AND n_capitals <= 0.4 * word_chars
        AND (n_words < 50 OR n_stop_words >= 0.04 * n_words)
        AND n_dup_lines <= 0.5 * n_lines
        AND n_bullets <= 0.9 * n_lines
        AND n_ellipses <= 0.3 * n_lines AS kept
FROM counts
