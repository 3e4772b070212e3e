"""Column expressions over lyric text: word counts, cleaners, years, lexicons, tokens.

Every function takes and returns a ``Column`` built from native Spark SQL expressions, so the
work stays inside whole-stage code generation; nothing here calls back into Python per row.

Regular expressions are Java's. Two conventions keep them equal to the Unicode-aware rules the
jobs promise:

* whitespace is the explicit class ``WS`` (Unicode white space plus the separators
  U+001C to U+001F), because Java's ``\\s`` is ASCII-only by default;
* a word character is ``[\\p{L}\\p{N}_]`` (letters, numbers, underscore), which leaves
  combining marks out.

Repetitions over long texts are written as single character-class loops so that the JVM
never recurses once per repetition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as a regex class body (Java syntax) and as a literal set of characters.
WS = r"\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WS_CHARS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WORD = r"\p{L}\p{N}_"


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(_text(c), F.lit(WS_CHARS))


def collapse_ws(c: Column | str) -> Column:
    """Replace every run of Unicode whitespace with one space."""
    return F.regexp_replace(_text(c), f"[{WS}]+", " ")


def spaces_only(c: Column | str) -> Column:
    """Every Unicode whitespace character replaced by a plain space (a per-character map)."""
    return F.translate(_text(c), WS_CHARS, " " * len(WS_CHARS))


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-whitespace characters; null and blank give 0."""
    # mapping whitespace to spaces first keeps the regex a one-character class, which the
    # JVM matches several times faster than the full Unicode whitespace class
    return F.coalesce(F.regexp_count(spaces_only(c), F.lit("[^ ]+")), F.lit(0)).cast("int")


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only text."""
    t = _text(c)
    return t.isNull() | (strip_ws(t) == F.lit(""))


# ---------------------------------------------------------------------------------------------
# Cleaners. Null or empty input gives "" in all four.
# ---------------------------------------------------------------------------------------------

_SECTION_TAG = r"\[[^\]\n]*\]"  # shortest [...] span within one line


def clean_basic(c: Column | str) -> Column:
    """Remove bracketed section tags, collapse whitespace, trim."""
    t = F.coalesce(_text(c), F.lit(""))
    t = F.regexp_replace(t, _SECTION_TAG, "")
    return strip_ws(collapse_ws(t))


def clean_markup(c: Column | str) -> Column:
    """Also remove line numbers, timestamps, markup and site headers."""
    t = F.coalesce(_text(c), F.lit(""))
    t = F.regexp_replace(t, _SECTION_TAG, "")
    t = F.regexp_replace(t, f"(?md)^[0-9]+[{WS}]*", "")
    t = F.regexp_replace(t, r"[0-9]+:[0-9]+", "")
    t = F.regexp_replace(t, r"<[^>\n]*>", "")
    t = F.regexp_replace(
        t,
        f"[0-9]+[{WS}]*Contributors[{WORD}]*[{WS}]*Translations[{WORD}]*"
        f"[{WS}]*Romanization[{WORD}]*",
        "",
    )
    t = F.regexp_replace(t, f"Lyrics[{WS}]*", "")
    return strip_ws(collapse_ws(t))


# Tempo marks that take the run of words after them with them, then bare movement words.
TEMPO_MARKS = ["allegro", "adagio", "largo", "presto", "andante"]
MOVEMENT_WORDS = ["sonata", "movement", "opus"]


def clean_strict(c: Column | str) -> Column:
    """Strip site header and footer, tags, tempo marks, numbering and punctuation; lower-case."""
    t = F.coalesce(_text(c), F.lit(""))
    t = F.regexp_replace(t, f"(?iu)\\A[0-9]+[{WS}]+Contributors[^\n]*?Lyrics", "")
    t = F.regexp_replace(t, r"(?ius)embed.*", "")
    t = F.regexp_replace(t, _SECTION_TAG, "")
    for mark in TEMPO_MARKS:
        # the mark plus every following (whitespace run, word run) pair
        t = F.regexp_replace(t, f"(?iu){mark}(?:[{WS}][{WS}{WORD}]*[{WORD}])?", "")
    for word in MOVEMENT_WORDS:
        t = F.regexp_replace(t, f"(?iu){word}", "")
    t = F.regexp_replace(t, f"(?iu)No\\.[{WS}]*[0-9]+", "")
    t = F.regexp_replace(t, r"\{Instrumental\}", "")
    t = F.regexp_replace(t, f"(?md)^[0-9]+[.)][{WS}]*", "")
    t = strip_ws(collapse_ws(t))
    t = F.regexp_replace(t, f"[^{WORD}{WS}]", "")
    return F.lower(t)


def clean_footer(c: Column | str) -> Column:
    """Remove lyrics-site boilerplate but keep the line structure."""
    t = F.coalesce(_text(c), F.lit(""))
    t = F.regexp_replace(t, r"[0-9]+Embed", "")
    t = F.replace(t, F.lit("You might also like"), F.lit(""))
    t = F.regexp_replace(t, r"\n{3,}", "\n\n")
    return strip_ws(t)


# ---------------------------------------------------------------------------------------------
# Years
# ---------------------------------------------------------------------------------------------


def derive_year(c: Column | str) -> Column:
    """Integer part of a trimmed decimal literal (sign, digits, optional fraction), else null."""
    t = strip_ws(_text(c))
    return F.when(
        t.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"),
        F.regexp_extract(t, r"\A([+-]?[0-9]+)", 1).try_cast("int"),
    )


def integer_text(c: Column | str) -> Column:
    """The integer value of trimmed text that is an optional sign and digits, else null."""
    t = strip_ws(_text(c))
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("int"))


def strict_year(c: Column | str, as_of_year: int) -> Column:
    """The year when the text is exactly four ASCII digits (no trimming), else ``as_of_year``."""
    t = _text(c)
    return F.when(t.rlike(r"\A[0-9]{4}\z"), t.try_cast("int")).otherwise(F.lit(as_of_year))


_MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def _valid_date_year(y: Column, m: Column, d: Column) -> Column:
    """``y`` when (y, m, d) is a real calendar date with year >= 1, else null."""
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", y, m, d), "yyyy-MM-dd")
    return F.when((y >= 1) & (m >= 1) & (m <= 12) & (d >= 1) & date.isNotNull(), y)


def extract_year(c: Column | str) -> Column:
    """Year of a mixed-format date text.

    Tries, as whole-text matches: ``yyyy-M-d``, ``yyyy/M/d`` (a real date), ``<Month> d, yyyy``
    with the full English month name in any case, and ``yyyy``; then the first standalone
    19xx or 20xx; else null.
    """
    s = _text(c)
    numeric = r"\A([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})\z"
    ny = F.regexp_extract(s, numeric, 1).try_cast("int")
    nm = F.regexp_extract(s, numeric, 3).try_cast("int")
    nd = F.regexp_extract(s, numeric, 4).try_cast("int")
    named = f"(?iu)\\A({'|'.join(_MONTHS)})[{WS}]+([0-9]{{1,2}}),[{WS}]+([0-9]{{4}})\\z"
    wy = F.regexp_extract(s, named, 3).try_cast("int")
    wm = F.array_position(F.array(*[F.lit(m) for m in _MONTHS]), F.lower(F.regexp_extract(s, named, 1)))
    wd = F.regexp_extract(s, named, 2).try_cast("int")
    plain = F.when(s.rlike(r"\A[0-9]{4}\z") & (s.try_cast("int") >= 1), s.try_cast("int"))
    loose = F.regexp_extract(s, f"(?<![{WORD}])(?:19|20)[0-9]{{2}}(?![{WORD}])", 0)
    return F.when((s.isNull()) | (s == ""), F.lit(None).cast("int")).otherwise(
        F.coalesce(
            F.when(s.rlike(numeric), _valid_date_year(ny, nm, nd)),
            F.when(s.rlike(named), _valid_date_year(wy, wm.cast("int"), wd)),
            plain,
            F.nullif(loose, F.lit("")).try_cast("int"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Lexicon scores, topic and keyword rules
# ---------------------------------------------------------------------------------------------

# Default lexicons: six English and three Hindi terms each.
ROMANCE_TERMS = ["love", "heart", "romance", "kiss", "embrace", "passion", "प्यार", "दिल", "इश्क़"]
SADNESS_TERMS = ["sad", "cry", "tear", "pain", "hurt", "goodbye", "दर्द", "जुदाई", "अलविदा"]


def lexicon_score(c: Column | str, terms: Sequence[str], per_hit: float = 0.1) -> Column:
    """``min(1, distinct terms found as substrings of the lower-cased text * per_hit)``."""
    low = F.lower(F.coalesce(_text(c), F.lit("")))
    hits = F.size(F.filter(F.array(*[F.lit(t.lower()) for t in terms]), lambda t: F.contains(low, t)))
    return F.least(F.lit(1.0), hits.cast("double") / F.lit(1.0 / per_hit))


def dominant_topic(romantic: Column | str, sadness: Column | str) -> Column:
    """'romantic' when its score is strictly higher, else 'sadness' (ties included)."""
    return F.when(_text(romantic) > _text(sadness), F.lit("romantic")).otherwise(F.lit("sadness"))


# Keyword rules of the rule-based baseline labeller, in the order they are tried.
KEYWORD_RULES = [
    ("country", ["whiskey", "country roads", "pickup truck"]),
    ("pop", ["rhythm", "dance", "melody"]),
    ("hip hop", ["rhymes", "hustling", "streets"]),
    ("jazz", ["saxophone", "smooth", "piano"]),
    ("blues", ["blues", "crying", "twelve bars"]),
    ("rock", ["guitar solos", "rock and roll", "headbang"]),
]
DEFAULT_RULE_GENRE = "pop"


def keyword_rule_label(c: Column | str, rules=KEYWORD_RULES, default: str = DEFAULT_RULE_GENRE) -> Column:
    """First rule with a keyword contained in the lower-cased text wins; else ``default``."""
    low = F.lower(F.coalesce(_text(c), F.lit("")))
    out = F.lit(default)
    for genre, words in reversed(list(rules)):
        hit = F.lit(False)
        for w in words:
            hit = hit | F.contains(low, F.lit(w))
        out = F.when(hit, F.lit(genre)).otherwise(out)
    return out


# ---------------------------------------------------------------------------------------------
# Tokens
# ---------------------------------------------------------------------------------------------

# Token separators: ASCII whitespace and , . ! ? ; : ' " ( ) [ ] \ / - _
TOKEN_SPLIT = r"[ \t\n\x0B\f\r,.!?;:'\"()\[\]\\/\-_]"

# Spark MLlib's default English stop-word list (181 words).
ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
her hers herself it its itself they them their theirs themselves what which who whom this that
these those am is are was were be been being have has had having do does did doing a an the and
but if or because as until while of at by for with about against between into through during
before after above below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor not only own
same so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll
i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've
they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't
shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
what's when's where's who's why's would
""".split()

# Song fillers and section names removed on top of the English list.
SONG_STOP_WORDS = [
    "oh", "yeah", "hey", "la", "na", "mmm", "ooh", "ah", "baby", "chorus", "verse",
    "repeat", "instrumental", "guitar", "solo", "intro", "outro", "uh", "whoa",
]

STOP_WORDS = ENGLISH_STOP_WORDS + SONG_STOP_WORDS


def tokenize(c: Column | str) -> Column:
    """Lower-case, split at ASCII whitespace and common punctuation, drop empty pieces."""
    return F.array_remove(F.split(F.lower(_text(c)), TOKEN_SPLIT), "")


def remove_stop_words(tokens: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Drop stop words (case-insensitively), keeping order and repeats."""
    # a literal IN list becomes a hash-set lookup per token
    stops = sorted({w.lower() for w in stop_words})
    return F.filter(_text(tokens), lambda w: ~F.lower(w).isin(*stops))
