"""Column functions on small hand-built rows, including awkward ones (nulls, blanks, Unicode).

All lyric and date texts here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from verselab.functions import text

NBSP = "\u00a0"


def one_column(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def apply(spark, fn, values):
    df = one_column(spark, values)
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_word_count_counts_runs_of_non_whitespace(spark):
    got = apply(spark, text.word_count, [None, "", " ", "a  b\tc\n", f"a{NBSP}b", "x\x1cy", "one", "  lead trail  "])
    assert got == [0, 0, 0, 3, 2, 2, 1, 2]


def test_word_count_matches_python_split_on_unicode_spaces(spark):
    samples = ["a\u2003b\u3000c", " x y", "tab\tand\x0bvt\x0cff", "é ü 한국 दिल", "[Chorus]\r\nla la"]
    got = apply(spark, text.word_count, samples)
    assert got == [len(s.split()) for s in samples]


def test_strip_ws_removes_unicode_whitespace_only_at_ends(spark):
    got = apply(spark, text.strip_ws, [f"{NBSP} K-Pop \t", "in  side", None])
    assert got == ["K-Pop", "in  side", None]


def test_clean_basic(spark):
    got = apply(spark, text.clean_basic, ["[Intro]\nslow  river\n[Hook] cold rain ", None, "", "[a\nb] c"])
    # a bracket pair split over two lines is not a tag
    assert got == ["slow river cold rain", "", "", "[a b] c"]


def test_clean_markup(spark):
    got = apply(
        spark,
        text.clean_markup,
        [
            "12 slow <b>river</b> at 3:45 Lyrics cold",
            "x 3 Contributors Translations Romanization Tide",
            "[Verse]\n7\n\nline",
            None,
        ],
    )
    assert got == ["slow river at cold", "x Tide", "line", ""]


def test_clean_strict(spark):
    got = apply(
        spark,
        text.clean_strict,
        [
            "3 Contributors Tide Lyrics[Hook]\n1. Slow - river!\n7Embed tail",
            "un largo camino aquí, café",
            "Sonata No. 5 {Instrumental} Opus",
            None,
            "ALLEGRO con brio, then",
        ],
    )
    assert got == ["slow  river 7", "un  café", "", "", " then"]


def test_clean_strict_on_very_long_text_does_not_overflow(spark):
    long_text = "andante " + " ".join(["word"] * 50000) + " !"
    got = apply(spark, text.clean_strict, [long_text])
    assert got == [""]


def test_clean_footer(spark):
    got = apply(spark, text.clean_footer, ["slow\n\n\n\nriver You might also like12Embed", "  \n", None])
    assert got == ["slow\n\nriver", "", ""]


@pytest.mark.parametrize(
    "raw, year",
    [(" 2019 ", 2019), ("2019.7", 2019), ("2019.0", 2019), ("2019-05-01", None), ("2e3", None),
     ("unknown", None), ("", None), (None, None), ("1875", 1875), ("0", 0), ("-12", -12),
     ("99999999999", None), (f"{NBSP}1987\t", 1987), ("1987.", None)],
)
def test_derive_year(spark, raw, year):
    assert apply(spark, text.derive_year, [raw]) == [year]


@pytest.mark.parametrize(
    "raw, year",
    [("2019-5-1", 2019), ("March 3, 1875", 1875), ("Mar 3, 1875", None), ("live in 1999!", 1999),
     ("2019-02-30", 2019), ("1875-02-30", None), ("2019/05/01", 2019), ("march 3, 2019", 2019),
     ("2019", 2019), (None, None), ("", None), ("x2019", None), ("in 2031 and 1999", 2031),
     ("2020-02-29", 2020), ("1900-02-29", 1900), ("0000", None)],
)
def test_extract_year(spark, raw, year):
    assert apply(spark, text.extract_year, [raw]) == [year]


def test_strict_year(spark):
    got = apply(spark, lambda c: text.strict_year(c, 2025), ["2019", " 2019", "2019-5-1", "March 3, 2019", None])
    assert got == [2019, 2025, 2025, 2025, 2025]


def test_lexicon_scores_and_topic(spark):
    df = one_column(spark, ["glove heartless crystal", "slow river", None, "LOVE love Love", "दिल टूटा दर्द"])
    out = df.select(
        text.lexicon_score("t", text.ROMANCE_TERMS).alias("r"), text.lexicon_score("t", text.SADNESS_TERMS).alias("s")
    ).select("r", "s", text.dominant_topic("r", "s").alias("topic")).collect()
    assert [(round(r.r, 6), round(r.s, 6), r.topic) for r in out] == [
        (0.2, 0.1, "romantic"),
        (0.0, 0.0, "sadness"),
        (0.0, 0.0, "sadness"),
        (0.1, 0.0, "romantic"),
        (0.1, 0.1, "sadness"),
    ]


def test_keyword_rules_first_hit_wins(spark):
    got = apply(
        spark,
        text.keyword_rule_label,
        ["Whiskey and a dance", "the dancer", "smooth blues", "Guitar Solos tonight", "nothing here", None, "rock  and roll"],
    )
    assert got == ["country", "pop", "jazz", "rock", "pop", "pop", "pop"]


def test_tokenize_and_stop_words(spark):
    df = one_column(spark, ["I'm OK_go-go a\\b/c R&B [x]", "Oh yeah, the baby's here", "", f"é{NBSP}x"])
    out = df.select(text.tokenize("t").alias("w")).select("w", text.remove_stop_words("w").alias("f")).collect()
    assert out[0].w == ["i", "m", "ok", "go", "go", "a", "b", "c", "r&b", "x"]
    assert out[0].f == ["m", "ok", "go", "go", "b", "c", "r&b", "x"]
    assert out[1].f == []
    assert out[2].w == [] and out[2].f == []
    assert out[3].w == [f"é{NBSP}x"]


def test_stop_word_list_is_spark_english_list(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert text.ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(text.ENGLISH_STOP_WORDS) == 181
