"""Simple DuckDB reference queries that compute the plans' exact results on small tables."""

_WORDS = r"""
    words AS (
        SELECT doc_id, coalesce(text, '') AS text,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM words
    )
"""

_WINDOWS = """
    windows AS (
        SELECT doc_id, place, n_words, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {following} FOLLOWING
        ) AS passage
        FROM placed
    )
"""

BASE_TEXT_MEASURES = rf"""
    WITH {_WORDS}, {_WINDOWS.format(following=2)},
    repeated AS (
        SELECT doc_id, place FROM windows WHERE place + 2 <= n_words
        QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
    ),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated)
        GROUP BY doc_id
    ),
    lined AS (
        SELECT *, list_filter(
            string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
        FROM words
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           len(words) < 50 OR 100 * coalesce(n, 0) > 50 * len(words) AS base_failed
    FROM lined LEFT JOIN covered USING (doc_id)
"""

WORDS_OUTSIDE_REPEATED_PASSAGES = f"""
    WITH {_WORDS}, {_WINDOWS.format(following=34)},
    repeated AS (
        SELECT doc_id, place FROM windows WHERE place + 34 <= n_words
        QUALIFY count(*) OVER (PARTITION BY passage) > 1
    ),
    covered AS (SELECT doc_id, unnest(range(place, place + 35)) AS place FROM repeated),
    kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined
        FROM placed ANTI JOIN covered USING (doc_id, place)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
           sha256(coalesce(joined, '')) AS kept_sha256
    FROM words LEFT JOIN kept USING (doc_id)
"""

SHINGLE_COMPONENTS = f"""
    WITH RECURSIVE {_WORDS}, {_WINDOWS.format(following=2)},
    shingles AS (
        SELECT DISTINCT doc_id, translate(
            passage, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS shingle
        FROM windows WHERE place + 2 <= n_words OR place = 1
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other
        FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
    )
    SELECT doc_id,
           (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
           min(other) AS component_id,
           (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
    FROM reached GROUP BY doc_id
"""

TURN_AND_ANSWER_DIGESTS = """
    WITH joined AS (
        SELECT conv_id, count(*) AS n_turns,
               string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn) AS turns,
               concat(string_agg(text, '' ORDER BY turn) FILTER (role = 'assistant')) AS answers
        FROM conversations GROUP BY conv_id
    )
    SELECT conv_id, n_turns, sha256(turns) AS turns_sha256,
           length(answers) AS loss_chars, sha256(answers) AS loss_sha256
    FROM joined
"""
