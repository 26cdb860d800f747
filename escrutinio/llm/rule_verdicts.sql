WITH cut AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT *, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM cut)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY pos)
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY pos ROWS 2 PRECEDING) AS in_repeat
    FROM (
        SELECT *, count(triple) OVER (PARTITION BY doc_id, triple) > 1 AS repeated,
            count(*) OVER (PARTITION BY doc_id, word) AS times
        FROM placed
    )
), by_word AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
        count(*) FILTER (in_repeat) AS n_repeat_words,
        count(*) FILTER (regexp_matches(word, '\pL')) AS n_letter_words,
        count(*) FILTER (regexp_matches(word, '\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}')) AS n_capital_words,
        coalesce(max(times), 0) AS n_top_word
    FROM (SELECT doc_id FROM cut) LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
), judged AS (
    SELECT by_word.*, len(lines) - len(list_distinct(lines)) AS n_dup_lines, [
        n_words < 50,
        100 * n_repeat_words > 50 * n_words,
        word_chars NOT BETWEEN 3 * n_words AND 10 * n_words,
        100 * n_symbols > 10 * n_words,
        100 * n_dup_lines > 50 * len(lines),
        100 * n_letter_words < 80 * n_words,
        100 * n_capital_words > 50 * n_words,
        100 * n_top_word > 30 * n_words,
        100 * len([1 FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦▪]')]) > 90 * len(lines),
        100 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) > 30 * len(lines),
        n_words > 100000,
        100 * n_dup_lines > 30 * len(lines),
        100 * len([1 FOR line IN lines IF regexp_matches(line, '[.!?"”»。！？][\x20\x09-\x0D]*$')]) < 12 * len(lines)
    ] AS failed
    FROM by_word JOIN cut USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed[1] OR failed[2] AS base_failed,
    NOT list_bool_or(failed[1:10]) AS kept,
    list_sum([failed[bit + 1]::BIGINT << bit FOR bit IN range(13)])::BIGINT AS failures,
    list_where(['too_short', 'repetitive', 'odd_word_length', 'many_symbols', 'repeated_lines', 'few_letters',
        'shouting', 'stuffed_word', 'bullet_list', 'teasers'], failed[1:10]) AS reasons
FROM judged
