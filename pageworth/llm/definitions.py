"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than speed."""

from pageworth.llm.quality import STOP_WORDS

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_WORD_POSITIONS = "SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split"


def _windows_sql(width: int) -> str:
    """Build SQL for each `width`-word n-gram in `placed`, with its `start` and its text as `seen`."""
    ngram_expr = " || ' ' || ".join(
        f"lead(word, {offset}) OVER text" for offset in range(width)
    )
    return f"""
    SELECT doc_id, place AS start, {ngram_expr} AS seen
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY seen IS NOT NULL"""


NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
split AS (SELECT doc_id, {_WORDS} AS words FROM lowered),
placed AS ({_WORD_POSITIONS}),
shingles AS (
    SELECT doc_id, seen AS shingle FROM ({_windows_sql(3)})
    UNION
    SELECT doc_id, array_to_string(words, ' ') FROM split WHERE len(words) IN (1, 2)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
meetings AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL),
links AS (
    SELECT m.doc_id, other
    FROM meetings m JOIN sizes a ON a.doc_id = m.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, n_shingles,
       (SELECT min(other) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
"""

DOCUMENT_QUALITY = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS ({_WORD_POSITIONS}),
windows AS ({_windows_sql(3)}),
repeats AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, seen) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + shift) AS n_covered
    FROM repeats, range(3) AS shifts(shift) GROUP BY doc_id),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
           len([w FOR w IN words IF list_contains({sorted(STOP_WORDS)}, w)]) AS n_stop_words,
           len(lines) AS n_lines,
           len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•‣▪][\s\v]')]) AS n_bullets,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipses
    FROM split LEFT JOIN covered USING (doc_id)),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'words', NULL),
        if(word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 10, 'word_length', NULL),
        if(100 * n_symbols > 10 * n_words, 'symbols', NULL),
        if(100 * n_capitals > 40 * word_chars, 'capitals', NULL),
        if(100 * n_stop_words < 4 * greatest(n_words, 1), 'stop_words', NULL),
        if(100 * n_repeat_words > 50 * n_words, 'repeated_words', NULL),
        if(100 * n_dup_lines > 50 * n_lines, 'duplicate_lines', NULL),
        if(100 * n_bullets > 90 * n_lines, 'bullet_lines', NULL),
        if(100 * n_ellipses > 30 * n_lines, 'ellipsis_lines', NULL)) AS failed_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS ({_WORD_POSITIONS}),
windows AS ({_windows_sql(20)}),
repeats AS (
    SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY seen ORDER BY doc_id, start) > 1),
removed AS (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

FILTER_INTERACTIONS = f"""
WITH RECURSIVE
filters(letter) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, filters WHERE NOT contains(filter_order, letter)),
split AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole, {_WORDS} AS words
    FROM documents),
judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           concat(
               if(len(words) < 200, 'A', ''),
               if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 2 * length(whole), 'C', ''),
               if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS failed
    FROM split),
kinds AS (SELECT *, count(*) AS n FROM judged GROUP BY ALL),
fates AS (
    SELECT *, filter_order[step] AS letter,
           coalesce([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])][1], 6) AS gone
    FROM kinds, orders, range(1, 6) AS steps(step) WHERE length(filter_order) = 5),
counts AS (
    SELECT part, filter_order, step::INT AS step,
           sum(if(gone > step, n, 0))::BIGINT AS kept,
           sum(if(gone = step, n, 0))::BIGINT AS removed,
           sum(if(gone < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(gone = step AND good, n, 0))::BIGINT AS good_lost,
           sum(if(gone = step AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY part, filter_order, step)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counts
"""

INFILLED_DOCUMENTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(sha256('7:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM split),
sections AS (
    SELECT *, coalesce(array_to_string(lines[1:low], ''), '') AS head,
           coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1:n], ''), '') AS tail
    FROM cut)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM sections
"""
