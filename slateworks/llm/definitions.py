"""Reference implementations of selected queries in DuckDB SQL over the same tables. Not optimised for scale."""

QUALITY_RULES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        dense_rank() OVER (ORDER BY doc_id, source, coalesce(text, '')) AS document,
        doc_id,
        source,
        coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS spelled
    FROM words
    WINDOW text AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE spelled IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, spelled) > 1),
        range(3) AS steps(step)
    GROUP BY row_no
), lines AS (
    SELECT
        row_no, document, source,
        regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT row_no, document, source, unnest(lines) AS line FROM docs)
), hosts AS (
    SELECT source, count(DISTINCT document) AS host_size FROM docs GROUP BY source
), removed AS (
    SELECT row_no, count(*) AS removed_lines, sum(len(normal))::BIGINT AS removed_words
    FROM (SELECT *, count(DISTINCT document) OVER (PARTITION BY source, normal) AS seen FROM lines) AS counted
    JOIN hosts ON counted.source IS NOT DISTINCT FROM hosts.source
    WHERE seen > 20 OR (seen >= 5 AND 100 * seen > 5 * host_size)
    GROUP BY row_no
), measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        n_words < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * n_words AS base_failed,
        coalesce(removed_lines, 0) AS n_removed_lines,
        coalesce(removed_words, 0) AS n_removed_words,
        100 * n_removed_words > 50 * n_words AS depleted
    FROM docs LEFT JOIN repeats USING (row_no) LEFT JOIN removed USING (row_no)
)
SELECT *, NOT base_failed AND NOT depleted AS kept FROM measured
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS sides(is_item, id, text)
), following AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT row_no, is_item, id, least(len(words), 10) AS own_width, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM texts
    )
), windows AS (
    SELECT row_no, is_item, id, place, width, array_to_string(ahead[1:width], ' ') AS spelled
    FROM following, (SELECT DISTINCT own_width AS width FROM following WHERE is_item)
    WHERE len(ahead) >= width AND (width = own_width OR NOT is_item)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT doc.row_no, item.id AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
        FROM windows AS doc JOIN windows AS item USING (spelled)
        WHERE item.is_item AND NOT doc.is_item
    )
    GROUP BY row_no
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
"""

FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), marks AS (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id
), screened AS MATERIALIZED (
    SELECT part, good, toxic, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(content, '[A-Z]')) > 5 * length(content), 'C', ''),
        if(regexp_matches(content, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN marks USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order, CAST(step AS INT) AS step
    FROM letters AS a, letters AS b, letters AS c, letters AS d, letters AS e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), runs AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM screened, steps
)
SELECT
    part, filter_order, step,
    count(*) FILTER (NOT gone AND NOT fails) AS kept,
    count(*) FILTER (NOT gone AND fails) AS removed,
    count(*) FILTER (gone AND fails) AS redundant,
    count(*) FILTER (fails AND length(failed) = 1) AS unique_fails,
    count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
    count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost,
    CAST(sum(removed) OVER (PARTITION BY part, filter_order[step]) AS BIGINT) AS shapley
FROM runs
GROUP BY part, filter_order, step
"""

CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), escaped AS (
    SELECT *, len(regexp_extract_all(role || ' ' || text, '\[/?INST\]|</?s>|[<\[]\\')) AS escapes,
        (left(role, 64), left(text, 64), md5(role || chr(10) || text)) AS tie
    FROM turns
), joined AS (
    SELECT
        conv_id,
        count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, tie) AS lines,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, tie) AS loss,
        sum(length('[INST]' || role || '[/INST]' || text || '</s>') + escapes)::BIGINT AS formatted_chars,
        count(*) FILTER (escapes > 0) AS n_escaped
    FROM escaped
    GROUP BY conv_id
)
SELECT
    conv_id, n_turns, sha256(lines) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
    formatted_chars, n_escaped, true AS round_trip
FROM joined
"""
