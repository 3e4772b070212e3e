"""Each operator against a brute-force version or an exact round trip, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from verselab.llm import digests, mixing, packing, passages, quality_rules, sharding, shingle_join, subtrees, suffix_arrays, token_files, url_filter
from verselab.llm.arrays import as_texts
from verselab.llm.encoder import WordEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, node string, extra int"


def made_up_texts() -> list[str | None]:
    """Texts from a small vocabulary: copies, near copies, shared passages, odd and empty ones."""
    rng = np.random.default_rng(5)
    vocabulary = np.array([f"w{i}" for i in range(400)] + ["É", "ß,", "x|y", "***"])
    base = [" ".join(rng.choice(vocabulary, n)) for n in (0, 1, 2, 5, 40, 80, 120, 300, 700)]
    near = [base[7].replace("w1 ", "w2 ", 1), base[8].replace("w3 ", "w4 ", 2), base[8].upper()]
    shared = [base[4] + "\n" + base[5][:200], "start " + base[5] + " end", base[6][60:] + base[6][:60]]
    return base + near + shared + [base[7], base[7], None, None, "", " \t\n", "\x00 \x01 é", "long" * 3000, "a " * 900]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, [None, "a", "b", "ä"][i % 4], "clash", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer() -> str:
    return packing.tokenizer_file(os.environ["TOKENIZER_DIR"])


def encoded(text: str | None, end: int) -> np.ndarray:
    ids = WordEncoder(tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4")


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_all_pairs(documents, words, percent):
    sets = {}
    for i, t in enumerate(made_up_texts()):
        w = WORD.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
        sets[i] = {tuple(w[j:j + words]) for j in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = shingle_join.link_texts(documents, shingle_join.Likeness(words, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}


def remaining(units: list, window: int, seen: dict, i: int) -> list[bool]:
    gone = [False] * len(units)
    for j in range(len(units) - window + 1):
        if seen.setdefault(tuple(units[j:j + window]), i) < i:
            gone[j:j + window] = [True] * window
    return gone


def test_repeated_words_equal_brute_force(documents):
    seen, expected = {}, {}
    for i, t in enumerate(made_up_texts()):
        words = (t or "").encode().split()
        gone = remaining(words, 13, seen, i)
        if any(gone):
            expected[i] = (sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    assert {r.doc_id: (r.n_removed, r.kept) for r in subtrees.without_repeats(documents).collect()} == expected


def test_repeated_bytes_equal_brute_force(documents):
    seen, expected = {}, {}
    for i, t in enumerate(made_up_texts()):
        data = list((t or "").encode())
        gone = remaining(data, 50, seen, i)
        if any(gone):
            expected[i] = (sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in suffix_arrays.without_repeats(documents).collect()} == expected


def test_crowded_anchors_are_split(documents, monkeypatch):
    monkeypatch.setattr(passages, "GROUP_FRAGMENTS", 2)
    test_repeated_words_equal_brute_force(documents)
    test_repeated_bytes_equal_brute_force(documents)


def test_no_group_outgrows_a_task(spark, monkeypatch):
    monkeypatch.setattr(passages, "GROUP_FRAGMENTS", 20)
    # made-up texts: one phrase that meets other words in each document
    texts = [" ".join([f"a{i * 7 % 90}", f"b{i}", f"c{i}", f"d{i}", "one phrase that all of them have", f"e{i}", f"f{i}", f"g{i}", f"h{i}"]) for i in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scheme = passages.Scheme(passages.word_units, 9, 5)
    anchors = passages.shared_anchors(rows, scheme)
    assert anchors.where("size(crowded) > 0").count() > 200  # elsewhere other words give the anchor
    windows = passages.cut_fragments(rows.join(anchors, "doc_id"), scheme, "crowded", distinct=True)
    groups = passages.split_by_prefix(windows, scheme).groupBy("anchor").count().collect()
    assert sum(r["count"] for r in groups) == windows.select("content").distinct().count() > 300
    assert max(r["count"] for r in groups) <= 20
    copies = spark.createDataFrame([(i, texts[0]) for i in range(300)], "doc_id long, text string").coalesce(1)
    assert passages.shared_anchors(copies, scheme).where("size(crowded) > 0").isEmpty()


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(3)
    for _ in range(500):
        text = rng.integers(0, rng.choice([1, 2, 4, 256]), rng.integers(0, 40)).astype(np.uint8)
        assert list(suffix_arrays.suffix_array(text)) == sorted(range(len(text)), key=lambda i: text.tobytes()[i:])


def test_statistics_equal_a_plain_count():
    texts = made_up_texts()
    found = quality_rules.text_statistics(as_texts(pa.array(texts)))
    for i, text in enumerate(t or "" for t in texts):
        words, seen, repeated = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        expected = len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), repeated, len(inside)
        assert tuple(int(found[c][i]) for c in quality_rules.COUNTS) == expected


def test_rules_hold_on_rows_not_learned_from():
    rng = np.random.default_rng(1)

    def sample(n):
        table = {c: rng.random(n) for c in quality_rules.COUNTS + quality_rules.SHARES}
        return table, (table["symbol_share"] > 0.7) & (table["upper_share"] < 0.5) | (table["repeat_share"] > 0.9)

    rules = quality_rules.learn_rules(*sample(3000))
    table, bad = sample(3000)
    caught = np.zeros(3000, bool)
    for rule in rules:
        caught |= quality_rules.covers(rule, table, np.ones(3000, bool))
    assert (caught == bad).mean() > 0.97


def test_packing_places_each_id_once(documents):
    rows = packing.pack_texts(documents, tokenizer()).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(made_up_texts()):
        ids, at = encoded(text, packing.END_ID), 0
        for r in sorted(by_document[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    for placed in by_sequence.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048


def test_packing_keeps_all_limits():
    limits = packing.Limits(tokens=100, segments=4, loss_tokens=30)
    packer, rng, placed = packing.Packer(limits, window=8), np.random.default_rng(2), []
    losses = [np.append(0, np.cumsum(rng.random(n) < 0.4)) for n in rng.integers(1, 250, 60)]
    for i, loss in enumerate(losses):
        placed += packer.add(i, len(loss) - 1, loss)
    placed += packer.finish()
    assert sum(p.length for p in placed) == sum(len(loss) - 1 for loss in losses)
    for sequence in {p.sequence for p in placed}:
        own = [p for p in placed if p.sequence == sequence]
        assert len(own) <= 4 and sum(p.length for p in own) <= 100
        assert sum(losses[p.example][p.start + p.length] - losses[p.example][p.start] for p in own) <= 30


def test_masked_prompts_bear_no_loss(spark):
    rng = np.random.default_rng(8)
    # made-up instructions with long prompts and short answers
    rows = [(i, "why " * int(rng.integers(0, 400)), "so " * int(rng.integers(0, 200))) for i in range(120)]
    found = packing.pack_texts(
        spark.createDataFrame(rows, "doc_id long, prompt string, text string").repartition(1), tokenizer(), limits=packing.Limits(loss_tokens=300), prompt="prompt"
    ).collect()
    encode = WordEncoder(tokenizer()).tokenizer.encode
    masked = {i: len(encode(p, add_special_tokens=False).ids) for i, p, _ in rows}
    answer = {i: len(encode(t, add_special_tokens=False).ids) + 1 for i, _, t in rows}
    tokens, bears = Counter(), Counter()
    for r in found:
        assert r.doc_tokens == masked[r.doc_id] + answer[r.doc_id]
        tokens[r.sequence_id] += r.length
        bears[r.sequence_id] += max(r.start + r.length - masked[r.doc_id], 0) - max(r.start - masked[r.doc_id], 0)
    assert sum(tokens.values()) == sum(masked.values()) + sum(answer.values())
    assert max(tokens.values()) <= 2048 and 250 < max(bears.values()) <= 300


def test_passages_go_without_touching_the_rest(spark):
    shared = " ".join(f"s{i}" for i in range(20))
    texts = [f"first\n\n{shared}", f"  a  b\n{shared}\n\nc\td\n", f"{shared} end", shared]
    rows = [(i, t, "k", "i", "t", "s") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string, _id string, _text string, _source string")
    found = {r.doc_id: r for r in subtrees.drop_repeated_passages(documents).collect()}
    assert [found[i].text for i in range(4)] == [texts[0], "  a  b\nc\td\n", "end", ""]
    assert all(tuple(r)[2:] == ("k", "i", "t", "s") for r in found.values())


def test_token_files_round_trip(spark, documents, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents, path, tokenizer())
    rows = {r.doc_id: r.ids for r in token_files.read_token_files(spark, path).collect()}
    assert rows == {i: encoded(t, token_files.END_ID).tolist() for i, t in enumerate(made_up_texts())}
    assert [r.doc_id for r in token_files.read_token_files(spark, path, keys=[7]).collect()] == [7]


def test_a_damaged_frame_is_noticed():
    whole = token_files.build_file(np.array([1, 2]), np.zeros(2, bool), np.array([3, 2]), np.arange(5)) + b"\n"
    assert [ids.tolist() for _, ids in token_files.TokenFile(whole).documents()] == [[0, 1, 2], [3, 4]]
    with pytest.raises(Exception):
        list(token_files.TokenFile(whole[:12] + bytes([whole[12] ^ 1]) + whole[13:]).documents())


def test_digests_tell_edits_from_other_texts(documents):
    texts = [t or "" for t in made_up_texts()]
    for r in digests.compare_with_edits(documents).collect():
        own, other = texts[r.doc_id], texts[r.doc_id - 1]
        cut = len(own) // 3
        changed = own[:len(own) - cut] + other[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(changed.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        if len(own) > 1000 and own[:50] != other[:50]:
            assert r.near_edited > r.near_next


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).select(
        sharding.rendezvous_shard(F.col("id"), [1, 1, 2]).alias("a"), sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("b")
    ).groupBy("a", "b").count().collect()
    assert all(r.a == r.b or r.b == 3 for r in rows)
    shares = [sum(r["count"] for r in rows if r.a == s) / 20_000 for s in range(3)]
    assert np.allclose(shares, [0.25, 0.25, 0.5], atol=0.02)


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 9), ["a", "b", "c", None][(i % 10 > 5) + (i % 10 > 7) + (i % 10 > 8)]) for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized, copies = mixing.plan_mix(documents)
    found = mixing.with_copies(sized, copies).collect()
    assert len(found) == 4000 and max(r.copies for r in found) <= 3
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 9
    assert mixing.mix_documents(documents).count() == sum(r.copies for r in found)


def test_url_rules_and_models(spark):
    urls = ["http://a.Example.net/en/1?q", "x://net/", "http://mynet/", "https://s.org/fr/", "http://example.com/de/", None, "no scheme"]
    host, path = url_filter.url_parts(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(host.alias("h"), path.alias("p"))
    found = rows.select("h", "p", url_filter.matching_rule(F.col("h"), F.col("p"))["rule"].alias("rule")).collect()
    assert [r.rule for r in found] == ["example.net/en/", "net/", None, "org/fr/", "example.com/de/", None, None]
    assert tuple(found[0])[:2] == ("a.example.net", "/en/1") and tuple(found[6])[:2] == ("", "")
    rng = np.random.default_rng(0)
    made_up = [("".join(rng.choice(list("abcd" if good else "cdef"), 12)), bool(good)) for good in rng.integers(0, 2, 600)]
    rows = [(i, t, good if i < 400 else None) for i, (t, good) in enumerate(made_up)]
    scored = url_filter.with_scores(spark.createDataFrame(rows, "i int, text string, accepted boolean")).cache()
    threshold = url_filter.best_threshold(scored)
    assert np.mean([(r.score >= threshold) == made_up[r.i][1] for r in scored.where("i >= 400").collect()]) > 0.95


def test_url_scores_equal_exact_counts(spark):
    rng = np.random.default_rng(2)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz0123456789-/.é"))
    # made-up URLs with far more contexts than 1 << 16
    texts = ["".join(rng.choice(letters, 60)) for _ in range(3000)] + ["", "a", None]
    rows = [(i, t, [True, False, None][i % 3]) for i, t in enumerate(texts)]
    found = url_filter.with_scores(spark.createDataFrame(rows, "i int, text string, accepted boolean").repartition(3)).collect()
    assert len(found) == len(texts)
    places = {r.i: [(b"\xff" * 5 + data)[j:j + 6] for j in range(len(data))] for r in found for data in [(r.text or "").encode()]}
    both, context = Counter(), Counter()
    for r in found:
        if r.accepted is not None and not r.held_out:
            for gram in places[r.i]:
                both.update((r.accepted, gram[k:]) for k in range(6))
                context.update((r.accepted, gram[k:-1]) for k in range(6))
    for r in found[::40] + [r for r in found if r.i >= 3000]:
        total = 0.0
        for gram in places[r.i]:
            for label, sign in ((True, 1), (False, -1)):
                p = 1 / 256
                for k in range(5, -1, -1):
                    p = (both[label, gram[k:]] + 3 * p) / (context[label, gram[k:-1]] + 3)
                total += sign * np.log(p)
        assert r.score == pytest.approx(total / max(len(places[r.i]), 1), abs=1e-9)


def test_empty_tables(nothing):
    for result in (
        shingle_join.link_texts(nothing), shingle_join.drop_near_copies(nothing), subtrees.drop_repeated_passages(nothing),
        suffix_arrays.without_repeats(nothing), mixing.mix_documents(nothing), digests.compare_with_edits(nothing),
        packing.pack_texts(nothing, tokenizer()), quality_rules.with_statistics(nothing),
    ):
        assert result.count() == 0


def test_filters_keep_the_columns(documents):
    clashing = ["kept", "_id", "_text", "_Statistics", "_source", "_copy", "size", "key", "band"]
    documents = documents.withColumns({c: F.lit(c) for c in clashing})
    labels = documents.select("doc_id", F.lit(1).alias("quality"))
    for result in (
        quality_rules.keep_good_documents(documents, labels), shingle_join.drop_near_copies(documents),
        subtrees.drop_repeated_passages(documents), mixing.mix_documents(documents),
    ):
        assert result.dtypes == documents.dtypes
        assert 0 < result.count()


def test_texts_without_a_partner_stay_out_of_the_join(spark):
    documents = spark.range(20_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    for kind in ("long", "string"):
        named = documents.withColumn("doc_id", F.col("doc_id").cast(kind))
        wanted = named.where("text % 100 = 7").select("doc_id")
        found = shingle_join.among(named, wanted)
        assert found.columns == named.columns and found.join(wanted, "doc_id", "left_semi").count() == 200
        assert found.count() < 200 + 20_000 / 10
    assert shingle_join.among(documents, documents.select("doc_id").limit(0)).count() == 0
