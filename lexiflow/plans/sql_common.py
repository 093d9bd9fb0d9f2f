"""Reference SQL (DuckDB dialect) for the corpus reports.

These statements restate what the reports compute in plain SQL over the five
corpus tables registered as views under their own names.  The tests run
them in DuckDB and compare with the Spark results.  They are written for
clarity, not speed: the pattern list is applied by a recursive CTE, one
pattern per step.

DuckDB's ``lower`` maps code point by code point, so the two context rules of
Unicode lower-casing that Spark applies are restated: a capital sigma at the
end of a word becomes the final sigma, and a dotted capital I becomes 'i'
plus a combining dot.  Lengths count UTF-16 units: code points plus one per
character above U+FFFF.
"""

from __future__ import annotations

CURRENT_FILES_CTE = r"""
cf AS (
  SELECT *, regexp_replace(dir, '/$', '') AS ndir,
         regexp_replace(dir, '/$', '') || '/' || file_name AS path
  FROM {catalog}
),
cf_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY version DESC, modified_at DESC, file_id DESC) AS vr
  FROM cf
),
c AS (
  SELECT * FROM cf_ranked
  WHERE starts_with(ndir, '/srv/corpus/') AND length(ndir) > 12 AND strpos(substr(ndir, 13), '/') = 0
    AND ends_with(file_name, '.txt') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
    AND vr = 1 AND deleted_at IS NULL
)"""

# Characters that the final-sigma rule skips over (case-ignorable).
_IGNORABLE = r"''.:·‘’\p{{Mn}}\p{{Me}}\p{{Cf}}\p{{Lm}}\p{{Sk}}"
FOLD_SQL = ("lower(regexp_replace(replace({0}, 'İ', 'i̇'), '(\\p{{L}}[" + _IGNORABLE + "]*)Σ(["
            + _IGNORABLE + "]*)([^\\p{{L}}" + _IGNORABLE + "]|$)', '\\1ς\\2\\3', 'g'))")

UTF16_LEN_SQL = r"(length({0}) + length(regexp_replace({0}, '[^\x{{10000}}-\x{{10FFFF}}]', '', 'g')))"


# Pieces of a documents table: every line of every text (CRLF, CR or LF ends
# a line).  ``file_id`` numbers the sources in order, so a per-source report
# groups by it and maps it back through ``docs``.
DOCUMENT_PIECES_CTE = r"""
docs AS MATERIALIZED (
  SELECT dense_rank() OVER (ORDER BY source) AS src_id, source, text FROM documents
),
p AS (
  SELECT file_id, generate_subscripts(parts, 1) AS line_no, 1 AS piece_no, unnest(parts) AS text
  FROM (SELECT src_id AS file_id, regexp_split_to_array(text, '\r\n|\r|\n') AS parts
        FROM docs WHERE text IS NOT NULL)
)"""

CATALOG_PIECES_CTE = r"""
l AS (
  SELECT file_id, line_no, any_value(line) AS line
  FROM file_lines WHERE file_id IN (SELECT file_id FROM c)
  GROUP BY file_id, line_no
),
p AS (
  SELECT file_id, line_no, generate_subscripts(parts, 1) AS piece_no, unnest(parts) AS text
  FROM (SELECT file_id, line_no,
               string_split(CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2)
                                 ELSE line END, chr(13)) AS parts
        FROM l WHERE line IS NOT NULL)
)"""


def _words_cte(patterns: str, stop: str | None, folded: bool = True, min_len: int = 3,
               catalog: str = "corpus_files", documents: bool = False, files: str | None = None) -> str:
    fold = FOLD_SQL.format("text") if folded else "text"
    stop_filter = (f"AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.list_name = '{stop}' "
                   f"AND s.word = t.token)") if stop else ""
    pattern_lists = ", ".join(f"'{p}'" for p in patterns.split("+"))
    order_case = " ".join(f"WHEN '{p}' THEN {i}" for i, p in enumerate(patterns.split("+")))
    # ``files`` adds CTEs that end in ``vf`` (file_id, ...), whose lines are
    # read instead of those of the current files ``c``.
    pieces = CATALOG_PIECES_CTE if files is None else (
        files + "," + CATALOG_PIECES_CTE.replace("(SELECT file_id FROM c)", "(SELECT file_id FROM vf)"))
    source = (DOCUMENT_PIECES_CTE if documents
              else CURRENT_FILES_CTE.format(catalog=catalog) + "," + pieces)
    return r"""WITH RECURSIVE
""" + source + r""",
pats_all AS (
  SELECT pattern, CASE list_name """ + order_case + r""" END AS list_pos, line_no
  FROM skip_patterns WHERE list_name IN (""" + pattern_lists + r""") AND pattern <> ''
),
pats AS (
  SELECT row_number() OVER (ORDER BY list_pos, line_no) AS i, pattern
  FROM (SELECT pattern, list_pos, line_no,
               row_number() OVER (PARTITION BY list_pos, pattern ORDER BY line_no) AS dup
        FROM pats_all) WHERE dup = 1
),
strip(file_id, line_no, piece_no, text, i) AS (
  SELECT file_id, line_no, piece_no, """ + fold + r""", 0 FROM p
  UNION ALL
  SELECT s.file_id, s.line_no, s.piece_no, regexp_replace(s.text, pats.pattern, ' ', 'g'), s.i + 1
  FROM strip s JOIN pats ON pats.i = s.i + 1
),
clean AS (
  SELECT file_id, line_no, piece_no, text FROM strip WHERE i = (SELECT count(*) FROM pats)
),
tok AS (
  SELECT file_id, line_no, piece_no, generate_subscripts(toks, 1) AS token_no, unnest(toks) AS token
  FROM (SELECT *, regexp_extract_all(text, '[^ \t\n\r\f]+') AS toks FROM clean)
),
kept AS (
  SELECT t.file_id, t.line_no, t.piece_no, t.token_no, t.token AS word FROM tok t
  WHERE """ + UTF16_LEN_SQL.format("t.token") + f" >= {min_len} " + stop_filter + r"""
)"""


# Word occurrences W('punct', 'default', 3), case folded, with positions.
WORDS_CTE = _words_cte("punct", "default")
WORDS_CASE_SENSITIVE_CTE = _words_cte("punct", "default", folded=False)
WORDS_MULTI_CTE = _words_cte("punct", "multi")
WORDS_POSSESSIVE_CTE = _words_cte("possessive", "default")
WORDS_MARGINS_CTE = _words_cte("margins+punct", "default")
# Tokens after patterns and splitting, before the length and stop filters.
TOKENS_CTE = _words_cte("punct", None, min_len=0)
# Long-enough tokens, no stop list.
LONG_TOKENS_CTE = _words_cte("punct", None)
# The corpus as it stood on 2025-01-01 00:00:00.
WORDS_AS_OF_CTE = _words_cte("punct", "default", catalog=(
    "(SELECT * REPLACE (CASE WHEN deleted_at <= TIMESTAMP '2025-01-01 00:00:00' THEN deleted_at END"
    " AS deleted_at) FROM corpus_files WHERE modified_at <= TIMESTAMP '2025-01-01 00:00:00')"))

# Word occurrences of the documents table, W('punct', 'default', 3).
DOCUMENT_WORDS_CTE = _words_cte("punct", "default", documents=True)

# Word occurrences of the two newest versions of every path with at least
# two catalog rows (deletion ignored); ``vf.side`` is 'new' or 'old'.
VERSION_WORDS_CTE = _words_cte("punct", "default", files=r"""
vf AS (
  SELECT file_id, path, CASE WHEN vr = 1 THEN 'new' ELSE 'old' END AS side
  FROM (SELECT *, count(*) OVER (PARTITION BY path) AS nv FROM cf_ranked
        WHERE starts_with(ndir, '/srv/corpus/') AND length(ndir) > 12 AND strpos(substr(ndir, 13), '/') = 0
          AND ends_with(file_name, '.txt') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.'))
  WHERE nv >= 2 AND vr <= 2
)""")

# Current files only (no text steps).
FILES_CTE = "WITH " + CURRENT_FILES_CTE.format(catalog="corpus_files")


def top_k_tail(k: int, source: str = "kept") -> str:
    """Top-k over the word occurrences of ``source``."""
    return f"""
SELECT word, cnt, rnk FROM (
  SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rnk
  FROM (SELECT word, count(*)::BIGINT AS cnt FROM {source} GROUP BY word))
WHERE rnk <= {k}"""


def group_top_tail(key: str, k: int, source: str) -> str:
    """Per-group top-k; ``source`` has columns key, word."""
    return f"""
SELECT {key}, word, cnt, rnk FROM (
  SELECT {key}, word, cnt, row_number() OVER (PARTITION BY {key} ORDER BY cnt DESC, word) AS rnk
  FROM (SELECT {key}, word, count(*)::BIGINT AS cnt FROM {source} GROUP BY {key}, word))
WHERE rnk <= {k}"""


# Saved-line parse: one trailing CR dropped, then word<TAB>digits.
SAVED_PARSE_CTE = r"""
sp AS (
  SELECT *, regexp_replace(raw_line, '\r$', '') AS ln FROM saved_lists
),
parsed AS (
  SELECT *,
    CASE WHEN ln = '' THEN 'blank'
         WHEN ln = 'word' || chr(9) || 'count' THEN 'header'
         WHEN regexp_full_match(ln, '[^\t]+\t[0-9]{1,19}')
              AND TRY_CAST(regexp_extract(ln, '\t([0-9]+)$', 1) AS BIGINT) IS NOT NULL THEN 'valid'
         ELSE 'malformed' END AS status
  FROM sp
),
saved AS (
  SELECT list_id, file_id, scope, line_no, status,
         CASE WHEN status = 'valid' THEN regexp_extract(ln, '^([^\t]+)\t', 1) END AS word,
         CASE WHEN status = 'valid' THEN TRY_CAST(regexp_extract(ln, '\t([0-9]+)$', 1) AS BIGINT) END AS cnt
  FROM parsed
)"""

TOP_100_TAIL = top_k_tail(100)
