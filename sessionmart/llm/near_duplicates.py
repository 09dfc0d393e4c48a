"""Near duplicates: every link between texts whose sets of word shingles are similar enough.

Two texts link when |A and B| / |A or B| of their distinct shingles reaches a
threshold.  The join is exact: no cap on candidates, and no link is lost.

1. Equal sets share a node, so copies of a text cost nothing further.
2. Sets are cut into parts of a few shingles each.  The parts with the most rare
   shingles are keys: as many as differences to a similar set can spoil, and one more, so two
   similar sets have one in common.  Nodes that share a key and fit in size are chained
   together; the connected groups of candidates hold every possible link.  Single
   shingles would chain unrelated texts to groups that grow with the corpus, and
   their comparisons with its square: the larger it is, the fewer of them are unique.
3. The hashed bitmap signatures of a candidate group meet in tiles, cut by size
   band and blocks where a group is large.  Counts of differing bits bound each
   overlap from above; groups fall apart where no pair can still link.
4. Only the texts of the groups that remain are moved; a filter of fixed size keeps
   the others back where they are read.  They meet in tiles of the same kind, where pairs that can still link are compared exactly, best first,
   until their groups connect.
5. Tiles' links are joined to components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.config import scratch_folder
from sessionmart.llm.components import components, local_roots
from sessionmart.llm.words import hash_strings, mix, split_words, text_slices

SHINGLE_WORDS = 5
PERCENT = 80
BAND_RATIO = 1.6
COUNTER_BITS = 22
COUNTER_BLOCKS = 1024
RARITY = np.exp2(40 - np.arange(256) / 8).astype(np.int64)  # of each level: in proportion to one over the count
SIGNATURE_BITS = 1024  # at least; more for larger sets
TILE_SIGNATURES = 32768
TILE_SIGNATURE_BYTES = 64 << 20
TILE_NODES = 8192
TILE_SHINGLES = 4_000_000
FILTER_WORDS = 1 << 18  # of 64 bits each: 4 MB in all, whatever the number of documents
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are lower-cased (A-Z).  A text with fewer words than a shingle has
    them all as one; without words the set is empty.
    """
    words = split_words(texts, lower=True)
    hashes = hash_strings(words.vocabulary)[words.codes]
    shingles = hashes.copy()
    for ahead in range(1, size):
        shingles[: len(hashes) - ahead] = mix(shingles[: len(hashes) - ahead] * MULTIPLIER) + hashes[ahead:]
    shingles = mix(shingles)
    sets = []
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(shingles[start : end - size + 1]))
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for at in range(start, end):
                whole = mix(whole * MULTIPLIER + hashes[at : at + 1])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def node_of(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _describe(size: int):
    """(doc_id, n_shingles, node, signature) of each text; the node of an empty set is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            nodes = [node_of(s) if len(s) else None for s in sets]
            signatures = pa.array([signature(s).tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.int64()), signatures],
                ["doc_id", "n_shingles", "node", "signature"],
            )

    return run


def _count_shingles(size: int):
    """How many texts hold shingles of each counter, as blocks of counters: (block, counts).

    A shingle's leading bits name its counter.  Full counters stay at their highest value.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in text_slices(batches):
            counts += np.bincount(counter_of(np.concatenate(shingle_sets(batch.column("text"), size))), minlength=len(counts))
        blocks = np.minimum(counts, 65535).astype(np.uint16).reshape(COUNTER_BLOCKS, -1)
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_BLOCKS), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "counts"])

    return run


def _add_counts(blocks: pa.Table) -> pa.Table:
    """The rarity levels of one block, from its counts in every task: eight levels to a doubling."""
    total = sum(np.frombuffer(counts, np.uint16).astype(np.int64) for counts in blocks["counts"].to_pylist())
    levels = np.minimum(np.round(8 * np.log2(1 + total)), 255).astype(np.uint8)
    return pa.table({"block": blocks["block"][:1], "levels": pa.array([levels.tobytes()], pa.binary())})


def counter_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).view(np.int64)


def shingle_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each counter are; a table of fixed size, whatever the number of documents."""
    counted = docs.mapInArrow(_count_shingles(size), "block int, counts binary").groupBy("block").applyInArrow(_add_counts, "block int, levels binary")
    levels = np.zeros((COUNTER_BLOCKS, (1 << COUNTER_BITS) // COUNTER_BLOCKS), np.uint8)
    for block, own in counted.collect():
        levels[block] = np.frombuffer(own, np.uint8)
    return levels.reshape(-1)


def size_bands(percent: int) -> np.ndarray:
    """The smallest size of each size band; similar sets are in the same band or in two next to each other."""
    starts, ratio = [1], max(BAND_RATIO, 100 / percent)
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, math.ceil(ratio * starts[-1])))
    return np.array(starts)


def rarest_shingles(own: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """As many of the rarest shingles of a set as a similar set can lack, and one more, so it has one of them too."""
    count = len(own) - -(-percent * len(own) // 100) + 1
    return own[np.argsort(levels, kind="stable")[:count]]


def set_keys(own: np.ndarray, levels: np.ndarray, percent: int, bands: np.ndarray) -> np.ndarray:
    """Keys of a sorted set: any similar set has one of them too.

    Hash ranges cut all sets of a size band into the same parts, half as many again as
    the shingles in which two similar sets can differ.  A difference spoils one part, so
    in one order for all sets, the first part that both share is among the first of each:
    as many as can be spoilt and one more.  Parts with the most rare shingles come first.
    All shingles of a part must agree, so a passage that some texts quote seldom links
    them, however large the corpus is.  Sets with too many empty parts have their rarest
    shingles as keys besides.  A set also meets the next band if similar sets reach it.
    """
    levels, scrambled, largest, keys = levels[counter_of(own)], mix(own), 100 * len(own) // percent, []
    first, last = np.searchsorted(bands, [len(own), largest], side="right")
    for end in bands[first : last + 1].tolist():
        parts = 3 * (end - 1) * (100 - percent) // (100 + percent) + 1
        spoilt = (len(own) + min(largest, end - 1)) * (100 - percent) // (100 + percent)
        part = (own >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1])
        contents = mix(np.add.reduceat(scrambled, starts) + np.uint64(end))
        keys.append(contents[np.lexsort([contents, -np.add.reduceat(RARITY[levels], starts)])[: spoilt + 1]])
        if len(starts) <= spoilt:
            keys.append(mix(rarest_shingles(own, levels, percent) + np.uint64(end)))
    return np.concatenate(keys)


def _keys(size: int, percent: int, levels: np.ndarray):
    """(key, node, n) of each set; sets that repeat in a slice count once."""
    bands = size_bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            distinct = {node_of(s): s for s in shingle_sets(batch.column("text"), size) if len(s)}
            if not distinct:
                continue
            keys = [set_keys(s, levels, percent, bands) for s in distinct.values()]
            counts = list(map(len, keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(list(distinct), np.int64), counts)), pa.array(np.repeat([len(s) for s in distinct.values()], counts))],
                ["key", "node", "n"],
            )

    return run


def _chain(percent: int):
    """Edges between nodes next to each other in size under one key, joined up within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other, last = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([last, np.stack([batch.column(c).to_numpy() for c in ("key", "n", "node")])], axis=1)
            (key, n, node), last = rows, rows[:, -1:]
            near = (key[1:] == key[:-1]) & (100 * n[:-1] >= percent * n[1:]) & (node[1:] != node[:-1])
            one.append(node[:-1][near])
            other.append(node[1:][near])
            if sum(map(len, one)) > 1 << 20:
                one, other = ([x] for x in local_roots(np.concatenate(one), np.concatenate(other)))
        nodes, roots = local_roots(np.concatenate(one), np.concatenate(other))
        linked = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(roots[linked])], ["a", "b"])

    return run


def candidate_edges(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) between nodes whose chains hold every two sets that can link."""
    keys = docs.mapInArrow(_keys(size, percent, shingle_levels(docs, size)), "key long, node long, n long")
    return keys.repartition("key").sortWithinPartitions("key", "n", "node").mapInArrow(_chain(percent), "a long, b long")


def signature(own: np.ndarray) -> np.ndarray:
    """A bitmap of a set in which every shingle flips the bit that its hash names.

    Sets that differ in d shingles differ in d bits at most.  The width is a
    power of two and follows the size, so that long texts tell apart as well.
    """
    width = max(SIGNATURE_BITS, 1 << (len(own) - 1).bit_length()) if len(own) else SIGNATURE_BITS
    flips = np.bincount(((own >> np.uint64(20)) % np.uint64(width)).view(np.int64), minlength=width)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


class SizedSignatures:
    """Sets in ascending size with their signatures, one matrix for each width."""

    def __init__(self, sizes: np.ndarray, signatures: list[np.ndarray]):
        self.sizes, self.own = sizes, signatures
        widths = np.array(list(map(len, signatures)))
        starts = [0, *(np.flatnonzero(np.diff(widths)) + 1).tolist()]
        self.runs = [(start, np.stack(signatures[start:end])) for start, end in zip(starts, [*starts[1:], len(widths)])]

    def differing(self, first: int, at: int) -> np.ndarray:
        """In how many bits each set from ``first`` differs from set ``at``, which is folded to the width of smaller ones."""
        counts = [np.zeros(0, np.int64)]
        for start, rows in self.runs:
            if start < at and first < start + len(rows):
                folded = np.bitwise_xor.reduce(self.own[at].reshape(-1, rows.shape[1]), axis=0)
                counts.append(np.bitwise_count(rows[max(first - start, 0) : at - start] ^ folded).sum(axis=1, dtype=np.int64))
        return np.concatenate(counts)

    def hopeful(self, at: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Places before ``at`` that can link with it, and the most similar they can be."""
        first = min(np.searchsorted(self.sizes, -(-percent * self.sizes[at] // 100)), at)
        total = self.sizes[first:at] + self.sizes[at]
        possible = np.minimum((total - self.differing(first, at)) // 2, self.sizes[first:at])
        hopeful = np.flatnonzero(100 * possible >= percent * (total - possible))
        return first + hopeful, possible[hopeful] / total[hopeful]


def possible_groups(sizes: np.ndarray, signatures: list[np.ndarray], percent: int) -> np.ndarray:
    """For each signature of a tile the number of one set that chains of possible links lead to."""
    order = np.argsort(sizes, kind="stable")
    sized, group = SizedSignatures(sizes[order], [signatures[k] for k in order]), np.arange(len(order))
    for at in range(1, len(order)):
        joined = np.unique(group[sized.hopeful(at, percent)[0]])
        if len(joined) > 1:
            group[:at][np.isin(group[:at], joined[1:])] = joined[0]
        if len(joined):
            group[at] = joined[0]
    result = np.empty(len(order), np.int64)
    result[order] = order[group]
    return result


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a tile the number of one set that links lead to."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(s) for s in sets])[order]
    sized, group = SizedSignatures(sizes, [signature(sets[k]) for k in order]), np.arange(len(sets))
    for at in range(1, len(sets)):
        others, similar = sized.hopeful(at, percent)
        for other in others[np.argsort(-similar, kind="stable")]:
            if group[other] == group[at]:
                continue
            shared = len(np.intersect1d(sets[order[other]], sets[order[at]], assume_unique=True))
            if 100 * shared >= percent * (sizes[other] + sizes[at] - shared):
                low, high = sorted((group[other], group[at]))
                group[group == high] = low
    result = np.empty(len(sets), np.int64)
    result[order] = order[group]
    return result


def _tiles(nodes: DataFrame, groups: DataFrame, blocks: Column, percent: int) -> DataFrame:
    """``nodes`` of the groups of (node, component), once for each tile: (component, band, low, high).

    A group of one block is one tile.  In larger ones every two blocks meet,
    for each size band together with the next smaller one.
    """
    grouped = nodes.join(groups, "node")
    grouped = grouped.join(grouped.groupBy("component").agg(F.ceil(blocks).alias("blocks")), "component")
    block, band = F.pmod(F.xxhash64("node"), F.col("blocks")), F.floor(F.log("n") / math.log(100 / percent)).cast("long")
    bands = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array(band, band + 1))
    return (
        grouped.withColumn("block", block)
        .withColumn("band", F.explode(bands))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("block", "other", "blocks")
    )


def likely_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``wanted``, and some others: those whose hash names a bit that a wanted key has set.

    The bits have a fixed size, so they are broadcast at any scale.  The more
    keys are wanted, the more other rows pass.
    """
    place = F.xxhash64(key)
    word, bit = F.pmod(F.shiftright(place, 6), F.lit(FILTER_WORDS)), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    bits = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return rows.join(F.broadcast(bits), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, tile_nodes: int = TILE_NODES, tile_signatures: int = TILE_SIGNATURES) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document of (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included.  Texts without words, also null, link with nothing.  Rows that
    repeat a ``doc_id`` are rows of their own, named alike.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select("doc_id", "text")
    folder = scratch_folder(spark, "near-duplicates")
    docs.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, node long, signature binary").write.parquet(folder)
    described = spark.read.parquet(folder)

    edges = candidate_edges(docs, shingle_words, percent)
    nodes = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"), F.min("signature").alias("signature"))

    def separate(tile: pa.Table) -> pa.Table:
        names = tile["node"].to_numpy()
        signatures = [np.frombuffer(bits, np.uint64) for bits in tile["signature"].to_pylist()]
        return pa.table({"a": names, "b": names[possible_groups(tile["n"].to_numpy(), signatures, percent)]})

    tile = ["component", "band", "low", "high"]
    small = _tiles(nodes, components(edges), F.greatest(F.count("*") / tile_signatures, F.sum(F.length("signature")) / TILE_SIGNATURE_BYTES), percent)
    groups = components(small.select("node", "n", "signature", *tile).groupBy(tile).applyInArrow(separate, "a long, b long"))

    def compare(tile: pa.Table) -> pa.Table:
        texts = tile["text"].combine_chunks()
        found = dict()
        for wanted, own in zip(tile["node"].to_pylist(), shingle_sets(texts, shingle_words)):
            if len(own) and node_of(own) == wanted:
                found[wanted] = own
        names = np.array(list(found), np.int64)
        return pa.table({"a": names, "b": names[linked_groups(list(found.values()), percent)] if len(names) else names})

    nodes = nodes.drop("signature")
    full = _tiles(nodes, groups, F.greatest(F.count("*") / tile_nodes, F.sum("n") / TILE_SHINGLES), percent)
    texts = likely_in(docs, full, "doc_id")
    links = components(texts.join(full, "doc_id").groupBy(tile).applyInArrow(compare, "a long, b long"))

    named = nodes.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    return described.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Rows of ``docs`` without near duplicates: one row of each group stays, and every text without words.

    It is the one with the smallest ``doc_id``.  Rows are told apart by number,
    so ids may repeat or be null.
    """
    folder = scratch_folder(docs.sparkSession, "numbered")
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    docs.select(record.alias("record"), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "record.text"), **settings).select(F.col("doc_id").alias("row"), "component_id")
    named = found.join(rows.select("row", F.col("record.doc_id").alias("doc_id")), "row")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = named.groupBy("component_id").agg(smallest.alias("kept")).select("kept.row")
    return rows.join(kept, "row", "left_semi").select(*[F.col(f"record.`{c}`").alias(c) for c in docs.columns])


def document_near_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles."""
    return near_duplicates(spark.read.parquet(f"{lake_dir}/documents.parquet"), shingle_words=4, percent=85)
