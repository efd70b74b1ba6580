"""DuckDB reference queries for the text plans.

DuckDB converts case one character at a time, so the queries add the few multi-character and
context-sensitive mappings needed for Latin and Greek text.
"""

from tallymill.plans.terms_sql import SPACE_CHARACTERS

ASCII_WORD_COUNTS = """
SELECT lower(word) AS word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]')) AS word FROM text_lines)
WHERE word <> '' GROUP BY 1
"""

RAW_TOKEN_COUNTS = rf"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[{SPACE_CHARACTERS}\x1C-\x1F]')) AS word
      FROM text_lines)
WHERE word <> '' GROUP BY 1
"""

UNICODE_WORD_COUNTS = r"""
SELECT lower(regexp_replace(replace(word, 'İ', 'i' || chr(775)), '(\pL)Σ$', '\1ς')) AS word,
       count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '[\pL\pM\pN_]+')) AS word FROM documents)
GROUP BY 1
"""

WORD_COUNT_DISAGREEMENTS = f"""
SELECT word, coalesce(c.count, 0) AS clean_count, coalesce(r.count, 0) AS raw_count
FROM ({ASCII_WORD_COUNTS}) c FULL JOIN ({RAW_TOKEN_COUNTS}) r USING (word)
WHERE c.count IS DISTINCT FROM r.count
"""

UPPER_CASE_PREVIEW = """
SELECT line_id, upper(replace(value, 'ß', 'SS')) AS value, count(*) OVER () AS line_count
FROM text_lines ORDER BY line_id LIMIT 5
"""

EXPORTED_LINES = r"""
SELECT unnest(regexp_extract_all(value || chr(10), '([^\r\n]*)(?:\r\n|\r|\n)', 1)) AS value
FROM text_lines
"""
