"""Shared fragments for the DuckDB reference SQL kept beside the jobs.

DuckDB's regular expressions are RE2, whose ``\\s`` is ASCII-only, so the Unicode whitespace
class is spelled out, and ``regexp_replace`` needs the 'g' flag to replace every match.
"""

# Unicode whitespace as an RE2 class body.
WS_RE2 = r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def trim_sql(expr: str) -> str:
    """SQL removing leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{WS_RE2}]+|[{WS_RE2}]+$', '', 'g')"


def word_count_sql(expr: str) -> str:
    """SQL counting runs of non-whitespace characters (0 for null)."""
    return f"len(regexp_extract_all(coalesce({expr}, ''), '[^{WS_RE2}]+'))"


def derive_year_sql(expr: str) -> str:
    """SQL of the integer part of a trimmed decimal literal, else null."""
    t = trim_sql(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def integer_text_sql(expr: str) -> str:
    """SQL of the integer value of trimmed sign-and-digits text, else null."""
    t = trim_sql(expr)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


CORE = "artist_name, track_name, release_date, genre, lyrics"

PREPARED_SQL = f"""
SELECT song_id, {CORE},
       {derive_year_sql('release_date')} AS year,
       CAST({word_count_sql('lyrics')} AS INTEGER) AS text_length
FROM lyric_corpus
WHERE artist_name IS NOT NULL AND track_name IS NOT NULL AND release_date IS NOT NULL
  AND genre IS NOT NULL AND lyrics IS NOT NULL
"""


def metrics_sql(source: str, group: str) -> str:
    """Weighted metrics over rows (group, label, prediction) of ``source``."""
    return f"""
cells AS (SELECT {group} AS g, label, prediction, count(*) AS r FROM {source} GROUP BY ALL),
per_label AS (SELECT g, label, sum(r) AS n, sum(CASE WHEN label = prediction THEN r ELSE 0 END) AS tp
              FROM cells GROUP BY g, label),
per_pred AS (SELECT g, prediction, sum(r) AS p FROM cells GROUP BY g, prediction),
j AS (SELECT l.g, n, tp, coalesce(p, 0) AS p FROM per_label l
      LEFT JOIN per_pred q ON l.g = q.g AND l.label = q.prediction),
m AS (SELECT g, sum(n) AS rows, sum(tp) / sum(n) AS accuracy,
             sum(CASE WHEN p > 0 THEN n * tp / p ELSE 0 END) / sum(n) AS weighted_precision,
             sum(tp) / sum(n) AS weighted_recall,
             sum(n * 2.0 * tp / (n + p)) / sum(n) AS f1
      FROM j GROUP BY g)"""


# Word characters as an RE2 class body: Unicode letters, numbers and underscore.
WORD_RE2 = r"\p{L}\p{N}_"


def collapse_sql(expr: str) -> str:
    """SQL replacing each run of Unicode whitespace with one space."""
    return f"regexp_replace({expr}, '[{WS_RE2}]+', ' ', 'g')"


def clean_basic_sql(expr: str) -> str:
    """SQL of the basic lyric cleaner."""
    t = f"regexp_replace(coalesce({expr}, ''), '\\[[^\\]\\n]*\\]', '', 'g')"
    return trim_sql(collapse_sql(t))


def clean_markup_sql(expr: str) -> str:
    """SQL of the markup lyric cleaner."""
    t = f"coalesce({expr}, '')"
    for pattern in [
        r"\[[^\]\n]*\]",
        f"(?m)^[0-9]+[{WS_RE2}]*",
        r"[0-9]+:[0-9]+",
        r"<[^>\n]*>",
        f"[0-9]+[{WS_RE2}]*Contributors[{WORD_RE2}]*[{WS_RE2}]*Translations[{WORD_RE2}]*"
        f"[{WS_RE2}]*Romanization[{WORD_RE2}]*",
        f"Lyrics[{WS_RE2}]*",
    ]:
        t = f"regexp_replace({t}, '{pattern}', '', 'g')"
    return trim_sql(collapse_sql(t))


def clean_strict_sql(expr: str) -> str:
    """SQL of the strict lyric cleaner."""
    t = f"coalesce({expr}, '')"
    t = f"regexp_replace({t}, '(?i)^[0-9]+[{WS_RE2}]+Contributors[^\\n]*?Lyrics', '')"
    t = f"regexp_replace({t}, '(?is)embed.*', '')"
    t = f"regexp_replace({t}, '\\[[^\\]\\n]*\\]', '', 'g')"
    for mark in ("allegro", "adagio", "largo", "presto", "andante"):
        t = f"regexp_replace({t}, '(?i){mark}(?:[{WS_RE2}][{WS_RE2}{WORD_RE2}]*[{WORD_RE2}])?', '', 'g')"
    for word in ("sonata", "movement", "opus"):
        t = f"regexp_replace({t}, '(?i){word}', '', 'g')"
    t = f"regexp_replace({t}, '(?i)No\\.[{WS_RE2}]*[0-9]+', '', 'g')"
    t = f"regexp_replace({t}, '\\{{Instrumental\\}}', '', 'g')"
    t = f"regexp_replace({t}, '(?m)^[0-9]+[.)][{WS_RE2}]*', '', 'g')"
    t = trim_sql(collapse_sql(t))
    t = f"regexp_replace({t}, '[^{WORD_RE2}{WS_RE2}]', '', 'g')"
    return f"lower({t})"


def clean_footer_sql(expr: str) -> str:
    """SQL of the footer cleaner."""
    t = f"coalesce({expr}, '')"
    t = f"regexp_replace({t}, '[0-9]+Embed', '', 'g')"
    t = f"replace({t}, 'You might also like', '')"
    t = f"regexp_replace({t}, '\\n{{3,}}', chr(10) || chr(10), 'g')"
    return trim_sql(t)


_MONTHS_SQL = "['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', " \
    "'october', 'november', 'december']"


def _valid_year_sql(y: str, m: str, d: str) -> str:
    return (
        f"CASE WHEN ({y}) >= 1 AND TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) IS NOT NULL "
        f"AND ({m}) BETWEEN 1 AND 12 AND ({d}) >= 1 THEN ({y}) END"
    )


def extract_year_sql(expr: str) -> str:
    """SQL of the mixed-format year parser."""
    s = expr
    numeric = "([0-9]{4})([-/])([0-9]{1,2})([-/])([0-9]{1,2})"
    ny, nm, nd = (f"TRY_CAST(regexp_extract({s}, '^{numeric}$', {g}) AS INTEGER)" for g in (1, 3, 5))
    same_sep = f"regexp_extract({s}, '^{numeric}$', 2) = regexp_extract({s}, '^{numeric}$', 4)"
    named = f"(?i)^(january|february|march|april|may|june|july|august|september|october|november|december)" \
        f"[{WS_RE2}]+([0-9]{{1,2}}),[{WS_RE2}]+([0-9]{{4}})$"
    wy = f"TRY_CAST(regexp_extract({s}, '{named}', 3) AS INTEGER)"
    wd = f"TRY_CAST(regexp_extract({s}, '{named}', 2) AS INTEGER)"
    wm = f"list_position({_MONTHS_SQL}, lower(regexp_extract({s}, '{named}', 1)))"
    loose = f"nullif(regexp_extract({s}, '(?:^|[^{WORD_RE2}])((?:19|20)[0-9]{{2}})(?:[^{WORD_RE2}]|$)', 1), '')"
    return f"""CASE WHEN {s} IS NULL OR {s} = '' THEN NULL ELSE coalesce(
  CASE WHEN regexp_full_match({s}, '{numeric}') AND {same_sep} THEN {_valid_year_sql(ny, nm, nd)} END,
  CASE WHEN regexp_matches({s}, '{named}') THEN {_valid_year_sql(wy, wm, wd)} END,
  CASE WHEN regexp_full_match({s}, '[0-9]{{4}}') AND TRY_CAST({s} AS INTEGER) >= 1 THEN TRY_CAST({s} AS INTEGER) END,
  TRY_CAST({loose} AS INTEGER)) END"""


def uniform_sql(seed: int, purpose: str, key: str) -> str:
    """The per-row draw u in [0, 1): first 8 hex digits of md5('<seed>:<purpose>:<key>') / 2^32."""
    digest = f"md5('{seed}:{purpose}:' || CAST({key} AS VARCHAR))"
    return f"(CAST(('0x' || substr({digest}, 1, 8)) AS UBIGINT) / CAST(4294967296 AS DOUBLE))"
