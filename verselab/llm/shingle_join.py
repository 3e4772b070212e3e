"""Link texts whose word n-grams overlap, by joining parity sketches.

A text's shingles are hashed to the bits of a sketch, each flipping its bit. A shingle that two
texts share flips the same bit in both, so sketches differ in at most as many bits as the shingle
sets differ in members. Two sets as alike as asked for differ in at most d shingles, hence, when
the sketch is cut into more than d parts, they agree on a part: texts are joined on equal parts.
A part is a long run of mostly empty bits, so it is kept as the XOR of its shingles' hashes. As d
grows with the size of the sets, each band of sizes has its own number of parts. Candidates are
compared by a short sketch, then by their real shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verselab.llm.arrays import LOWER_WORD_CODES, Texts, as_texts, find_words, mix, ngrams, pieces, runs
from verselab.llm.components import components
from verselab.llm.stored import stored
from verselab.sources.tables import table_path

BAND_GROWTH = 1.5
LEVEL_BITS = 6
BITS_PER_DIFFERENCE = 6
BUCKET_BLOCK = 2048
PARTNER_BLOCK = 64
MARKS_PER_ID = 16
MOST_MARKS = 1 << 27


@dataclass(frozen=True)
class Likeness:
    """Texts count as linked if ``100 * shared shingles >= percent * all their shingles``."""

    words: int = 5
    percent: int = 80

    @property
    def share(self) -> float:
        """Most members in which two linked sets differ, as a share of the sum of their sizes."""
        return (100 - self.percent) / (100 + self.percent)

    def band(self, size: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(size, 1) + 1e-9) / np.log(BAND_GROWTH)).astype(np.int64)

    def differences(self, band: np.ndarray) -> np.ndarray:
        """The most members in which two linked sets of at most this band's sizes can differ."""
        largest = np.ceil(BAND_GROWTH ** (band + 1.0))
        return np.floor(2 * self.share * largest + 1e-9).astype(np.int64)

    def spare_parts(self, band: np.ndarray) -> np.ndarray:
        """Parts beyond ``differences + 1``: sets with no more empty parts than these can leave the
        empty ones out and still agree on a filled one."""
        parts = self.differences(band) + 1
        return np.ceil(2 * parts * np.exp(-(BAND_GROWTH ** band) / parts)).astype(np.int64) + 1

    def reaches_up(self, size: np.ndarray) -> np.ndarray:
        """Whether a set can be linked with one of the next band."""
        return size * 100 / self.percent >= BAND_GROWTH ** (self.band(size) + 1.0) - 1e-6


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, 48-bit hash) of each text's distinct shingles, sorted by text.

    A text with fewer words than a shingle has all its words as its only one; one without words
    has none. Case of A-Z does not matter.
    """
    found = find_words(texts, LOWER_WORD_CODES)
    at, hashes = ngrams(found.hash, found.text, words)
    text = found.text[at]
    counts = np.diff(found.first)
    for n in range(1, words):
        short = np.flatnonzero(counts == n)
        if len(short):
            total = np.zeros(len(short), np.uint64)
            for k in range(n):
                total = mix(total * np.uint64(3) + found.hash[found.first[short] + k])
            text, hashes = np.append(text, short), np.append(hashes, total)
    keys = np.unique(text.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1)


def node_hashes(text: np.ndarray, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each text's whole set of shingles."""
    total = np.zeros(len(counts), np.uint64)
    np.add.at(total, text, mix(shingles))
    return mix(total + counts.astype(np.uint64))


def sketch_bits(band: np.ndarray, like: Likeness) -> np.ndarray:
    return (like.differences(band) * BITS_PER_DIFFERENCE // 64 + 1) * 64


def band_parts(text: np.ndarray, shingles: np.ndarray, band: np.ndarray, like: Likeness) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Join keys and short sketches of some sets, each for its given band (-1: none).

    Gives the set of each key, the keys, and the sketches. A key's lowest bits are the band.
    """
    parts = np.where(band >= 0, like.differences(np.maximum(band, 0)) + 1 + like.spare_parts(np.maximum(band, 0)), 0)
    bits = np.where(band >= 0, sketch_bits(np.maximum(band, 0), like), 0)
    chosen = band[text] >= 0
    text, shingles = text[chosen], shingles[chosen]
    first, first_bit = np.cumsum(parts) - parts, np.cumsum(bits) - bits
    scrambled = mix(shingles + np.uint64(0x51ED2701))
    words = np.zeros(int(parts.sum()), np.uint64)
    part = first[text] + (scrambled % np.maximum(parts, 1)[text].astype(np.uint64)).astype(np.int64)
    np.bitwise_xor.at(words, part, mix(scrambled))
    bit = first_bit[text] + (mix(shingles ^ np.uint64(0xA0761D64)) % np.maximum(bits, 1)[text].astype(np.uint64)).astype(np.int64)
    parity = np.packbits((np.bincount(bit, minlength=int(bits.sum())) & 1).astype(bool))
    sketches = [parity[a // 8:(a + b) // 8].tobytes() for a, b in zip(first_bit, bits)]

    owner = np.repeat(np.arange(len(band)), parts)
    number = np.arange(len(words)) - first[owner]
    empty = words == 0
    many_empty = np.bincount(owner[empty], minlength=len(band)) > np.where(band >= 0, like.spare_parts(np.maximum(band, 0)), 0)
    use = ~empty | many_empty[owner]
    keys = mix(words + mix(number.astype(np.uint64))) & ~np.uint64((1 << LEVEL_BITS) - 1) | band[owner].astype(np.uint64)
    return owner[use], keys[use].view(np.int64), sketches


def sketched(documents: DataFrame, like: Likeness, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node``, ``band``, ``sketches`` and ``keys`` of each document.

    ``node`` names the set of shingles; it is null for an empty set. Of equal sets in one batch
    only the first carries keys.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, text):
                of, shingles = shingle_sets(texts, like.words)
                n = np.bincount(of, minlength=len(texts))
                node = node_hashes(of, shingles, n)
                _, first = np.unique(node, return_index=True)
                band = like.band(n)
                joins = np.isin(np.arange(len(texts)), first) & (n > 0)
                own = np.where(joins & (like.differences(band) > 0), band, -1)
                up = np.where(joins & (like.differences(band + 1) > 0) & like.reaches_up(n), band + 1, -1)
                owner_a, keys_a, sketches_a = band_parts(of, shingles, own, like)
                owner_b, keys_b, sketches_b = band_parts(of, shingles, up, like)
                owner, keys = np.append(owner_a, owner_b), np.append(keys_a, keys_b)
                order = np.argsort(owner, kind="stable")
                offsets = np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(key), "n_shingles": pa.array(n, pa.int64()),
                    "node": pa.array(node.view(np.int64), mask=n == 0), "band": pa.array(band, pa.int64()),
                    "own_sketch": pa.array(sketches_a, pa.binary()), "up_sketch": pa.array(sketches_b, pa.binary()),
                    "keys": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[order])),
                })

    kind = documents.schema[key].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, node long, band long, own_sketch binary, up_sketch binary, keys array<long>"
    return documents.select(key, text).mapInArrow(run, schema)


def among(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` is in ``wanted``, and a few others.

    A joined table of texts would be shuffled as a whole for the few texts that have a partner. So the
    wanted ids mark places in a table of bits, and only texts whose id falls on a marked one go on. The
    table is broadcast: it takes two bytes for each wanted id, and ``MOST_MARKS`` bits at most.
    """
    places = min(MOST_MARKS, max(1, wanted.count() * MARKS_PER_ID))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(places)) + 1
    marks = wanted.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks")
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    marked = F.getbit(byte, at.bitwiseAND(7).cast("int")) == 1
    return documents.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("_bucket")).where(marked).select(*documents.columns)


def linked_pairs(pairs: DataFrame, documents: DataFrame, nodes: DataFrame, like: Likeness) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose texts are really linked.

    ``nodes`` names a document of ``documents`` (``doc_id``, ``text``) for each ``node``. The text of
    ``b`` travels once for about ``PARTNER_BLOCK`` partners, however many it has.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a leading text comes before its partners, possibly in an earlier batch
        leader, leader_shingles = 0, np.zeros(0, np.uint64)
        for batch in batches:
            for part, texts in pieces(batch, "text"):
                of, shingles = shingle_sets(texts, like.words)
                n = np.bincount(of, minlength=len(texts))
                node = part.column("node").to_numpy()
                meant = node_hashes(of, shingles, n).view(np.int64) == node  # not so if documents share an id
                partner = part.column("partner").to_numpy(zero_copy_only=False)
                leads = meant & ~partner
                led_by = np.cumsum(leads)
                leaders, sizes = np.append(leader, node[leads]), np.append(len(leader_shingles), n[leads])
                keyed = led_by[of].astype(np.uint64) << np.uint64(48) | shingles
                known = np.append(leader_shingles, keyed[leads[of]])
                shared = np.bincount(of[np.isin(keyed, known)], minlength=len(texts))
                linked = meant & partner & (100 * shared >= like.percent * (n + sizes[led_by] - shared))
                yield pa.RecordBatch.from_pydict({"a": pa.array(node[linked], pa.int64()), "b": pa.array(leaders[led_by[linked]], pa.int64())})
                leader = leaders[-1]
                if leads.any():
                    leader_shingles = shingles[of == np.flatnonzero(leads)[-1]]

    pairs = stored(pairs)
    many = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / PARTNER_BLOCK).alias("_blocks")).where("_blocks > 1")
    block = F.pmod(F.xxhash64("a"), F.coalesce("_blocks", F.lit(1)))
    both = F.array(F.struct(F.col("a").alias("node"), F.lit(True).alias("partner")), F.struct(F.col("b").alias("node"), F.lit(False).alias("partner")))
    wanted = pairs.join(many, "b", "left").select(F.xxhash64("b", block).alias("group"), F.inline(both)).distinct()
    named = stored(wanted.join(nodes, "node"))
    return (
        among(documents, named.select(F.col("first_id").alias("doc_id"))).join(named.withColumnRenamed("first_id", "doc_id"), "doc_id")
        .select("group", "partner", "node", "text")
        .repartition("group").sortWithinPartitions("group", "partner").mapInArrow(run, "a long, b long")
    )


def alike_by_sketch(pairs: DataFrame, sketches: DataFrame, like: Likeness) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``, ``level``) whose sketches leave room for a link."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = as_texts(batch.column("sketch_a")), as_texts(batch.column("sketch_b"))
            apart = np.add.reduceat(np.bitwise_count(a.data ^ b.data).astype(np.int64), a.offsets[:-1])
            near = apart <= like.share * batch.column("n").to_numpy() + 1e-9
            yield batch.filter(pa.array(near)).select(["a", "b"])

    def side(name: str) -> DataFrame:
        return sketches.select(
            F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("band").alias(f"band_{name}"),
            F.col("own_sketch").alias(f"own_{name}"), F.col("up_sketch").alias(f"up_{name}"),
        )

    def sketch(name: str) -> Column:
        return F.when(F.col("level") == F.col(f"band_{name}"), F.col(f"own_{name}")).otherwise(F.col(f"up_{name}")).alias(f"sketch_{name}")

    joined = pairs.join(side("a"), "a").select("a", "b", "level", "n_a", sketch("a")).join(side("b"), "b")
    return joined.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "sketch_a", sketch("b")).mapInArrow(run, "a long, b long").distinct()


def close_pairs(members: DataFrame, sketches: DataFrame, like: Likeness, every: bool) -> DataFrame:
    """Pairs of unconnected nodes in one bucket whose sketches are close enough for a link.

    ``members`` has ``hub``, ``level``, ``node`` and ``component``; hub and level name a bucket.
    With ``every`` off, only pairs that would connect what no closer pair of the bucket connects.
    Buckets above ``BUCKET_BLOCK`` nodes are cut into blocks, and each two blocks are compared in a
    task of their own.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in runs(batches, "bucket"):
            node, component, n = (bucket.column(c).to_numpy() for c in ("node", "component", "n_shingles"))
            bits = np.frombuffer(b"".join(bucket.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
            group = np.unique(component, return_inverse=True)[1]
            found_a, found_b = [], []
            for i in range(1, len(node)):
                apart = np.bitwise_count(bits[:i] ^ bits[i]).sum(axis=1, dtype=np.int64)
                near = np.flatnonzero((group[:i] != group[i]) & (apart <= like.share * (n[:i] + n[i]) + 1e-9))
                if len(near) and not every:
                    near = near[np.argsort(apart[near], kind="stable")]
                    near = near[np.unique(group[near], return_index=True)[1]]
                    group[np.isin(group, group[near])] = group[i]
                found_a.append(np.full(len(near), node[i]))
                found_b.append(node[near])
            if found_a:
                a, b = np.concatenate(found_a), np.concatenate(found_b)
                yield pa.RecordBatch.from_pydict({"a": pa.array(np.maximum(a, b), pa.int64()), "b": pa.array(np.minimum(a, b), pa.int64())})

    sizes = members.groupBy("hub", "level").agg(F.count(F.lit(1)).alias("_n"), F.min("component").alias("_low"), F.max("component").alias("_high"))
    blocks = F.ceil(F.col("_n") / BUCKET_BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda x: F.struct(F.least(x, F.col("_mine")), F.greatest(x, F.col("_mine"))))
    # two buckets whose names collide have the same level, so their sketches can be compared
    bucket = F.xxhash64("hub", "level", "_pair").bitwiseAND(F.lit(-1 << LEVEL_BITS)).bitwiseOR(F.col("level"))
    open_members = (
        members.join(sizes.where("_low < _high").withColumn("_blocks", blocks), ["hub", "level"])
        .withColumn("_mine", mine).withColumn("_pair", F.explode(others))
        .select(bucket.alias("bucket"), "node", "component", "level")
    )
    sketch = F.when(F.col("level") == F.col("band"), F.col("own_sketch")).otherwise(F.col("up_sketch"))
    rows = open_members.join(sketches, "node").select("bucket", "node", "component", "n_shingles", sketch.alias("sketch"))
    return rows.repartition("bucket").sortWithinPartitions("bucket", "n_shingles", "node").mapInArrow(run, "a long, b long").distinct()


def in_doubt(tried: DataFrame, links: DataFrame) -> DataFrame:
    """``node``: all nodes among which ``tried`` pairs (``a``, ``b``) may hide a link.

    The closest pairs of each bucket and the links known before together connect all close pairs. So
    where every tried pair of such a region is connected by real links, no close pair is left.
    """
    known, region = components(links), components(links.unionByName(tried))
    for side in ("a", "b"):
        tried = tried.join(known.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}")), side, "left")
    failed = tried.where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select(F.col("a").alias("node"))
    return region.join(region.join(failed, "node").select("component").distinct(), "component", "left_semi").select("node")


def link_texts(documents: DataFrame, like: Likeness = Likeness(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    The component is the smallest key reachable by links, the document's own included. Equal sets
    of shingles are one node throughout, so copies cost no pairs. The lowest node with a part is the
    part's hub, and a bucket holds all nodes that share a part with their hub: near copies agree on
    most of their parts, yet meet only once. Buckets are resolved in three steps: every node
    against its hub; then the closest unconnected pairs; then, only around those that proved not to
    be links, whatever close pairs are left between components. A null text counts as empty; texts
    without words are linked with nothing. Documents that share a key share its component.
    """
    # the keys go straight into their shuffle; storing them would take more room than the texts
    sketches_and_keys = sketched(documents, like, key, text)
    rows = stored(sketches_and_keys.drop("keys"))
    by_key = Window.partitionBy("key")
    in_bucket = sketches_and_keys.select(F.explode("keys").alias("key"), "node").withColumns(
        {"hub": F.min("node").over(by_key), "last": F.max("node").over(by_key)}
    )
    level = F.col("key").bitwiseAND((1 << LEVEL_BITS) - 1).alias("level")
    members = stored(in_bucket.where("hub < last").select("hub", level, "node").distinct())
    nodes = stored(rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id")))
    texts = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    sketches = stored(
        rows.where("length(own_sketch) + length(up_sketch) > 0").join(members.select("node").distinct(), "node", "left_semi")
        .select("node", "n_shingles", "band", "own_sketch", "up_sketch").dropDuplicates(["node"])
    )

    pairs = members.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"), "level")
    links = stored(linked_pairs(alike_by_sketch(pairs, sketches, like), texts, nodes, like))

    def close(members: DataFrame, every: bool) -> DataFrame:
        placed = members.join(components(links), "node", "left").select("hub", "level", "node", F.coalesce("component", "node").alias("component"))
        return stored(close_pairs(placed, sketches, like, every))

    tried = close(members, every=False)
    links = links.unionByName(stored(linked_pairs(tried, texts, nodes, like)))
    left = close(members.join(stored(in_doubt(tried, links)), "node", "left_semi"), every=True)
    links = links.unionByName(stored(linked_pairs(left, texts, nodes, like)))

    classes = components(links).join(nodes, "node")
    lowest = classes.groupBy("component").agg(F.min("first_id").alias("_class"))
    placed = nodes.join(classes.join(lowest, "component").select("node", "_class"), "node", "left")
    found = placed.select("node", F.coalesce("_class", "first_id").alias("component_id"))
    return rows.select("doc_id", "n_shingles", "node").join(found, "node", "left").select(
        F.col("doc_id").alias(key), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share 90 % of their three-word shingles, directly or in steps."""
    return link_texts(spark.read.parquet(table_path(data_dir, "documents")), Likeness(words=3, percent=90))


def drop_near_copies(documents: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; columns unchanged.

    Of rows that share an id one stays. Rows without an id all stay.
    """
    named = documents.where("doc_id is not null")
    first = link_texts(named, like).where("doc_id = component_id").select("doc_id")
    return named.dropDuplicates(["doc_id"]).join(first, "doc_id", "left_semi").select(*documents.columns).unionByName(
        documents.where("doc_id is null")
    )
