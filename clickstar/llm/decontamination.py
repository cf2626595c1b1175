"""Benchmark items that turn up inside documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickstar.llm.words import PUNCTUATION, Words, blocks, hash_bits, majority_bits, shingle_hashes
from clickstar.session import materialize

#: Blocks of 16 bits into which fingerprints are split.
BLOCKS = 4
#: Items, about, that are held in memory together.
ITEMS_AT_ONCE = 2_000
#: Documents with passages, about, that one task compares with such a group of items.
DOCUMENTS_AT_ONCE = 500
#: Size of the table that tells which groups of items may have a shingle: 8 MB, whatever the number of items.
SLOTS = 1 << 20
#: Groups that the table tells apart; further groups share a bit.
GROUP_BITS = 64


class _Items:
    """Benchmark items with the same number of words, filed under all blocks close to theirs."""

    def __init__(self, width: int, ids: list, hashes: list[np.ndarray], max_bits: int):
        self.width, self.ids, self.max_bits = width, ids, max_bits
        self.n_words = len(hashes[0])
        shingles = [shingle_hashes(h, width) for h in hashes]
        self.counts = [Counter(s.tolist()) for s in shingles]
        self.known = np.unique(np.concatenate(shingles))
        self.prints = np.array([majority_bits(hash_bits(s).sum(axis=0), len(s)) for s in shingles], np.uint64)
        # If all of a fingerprint's blocks differ in more bits than this, it differs in more than max_bits.
        flips = [sum(1 << b for b in bits) for n in range(max_bits // BLOCKS + 1) for bits in combinations(range(16), n)]
        near = self.prints.view("<u2").reshape(-1, BLOCKS)[:, :, None] ^ np.array(flips, np.uint16)
        self.filed = []
        for b in range(BLOCKS):
            values = near[:, b].ravel()
            order = np.argsort(values, kind="stable")
            self.filed.append((np.searchsorted(values[order], np.arange((1 << 16) + 1)), (order // len(flips)).astype(np.int32)))

    def hits(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles occur in any item."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return self.known[at] == shingles

    def close(self, fingerprint: np.uint64) -> set[int]:
        """Items within ``max_bits`` of a fingerprint."""
        parts = np.array([fingerprint], "<u8").view("<u2").tolist()
        some = np.unique(np.concatenate([items[at[v]:at[v + 1]] for v, (at, items) in zip(parts, self.filed)]))
        return set(some[np.bitwise_count(self.prints[some] ^ fingerprint) <= self.max_bits].tolist())

    def matches(self, shingles: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
        """Best similarity and its place for each item found in one passage."""
        best: dict[int, tuple[float, int]] = {}
        n = self.n_words - self.width + 1  # shingles of a window as long as the items
        starts = _full_windows(self.hits(shingles), n, least)
        for part in np.split(starts, np.flatnonzero(np.diff(starts) > n) + 1) if len(starts) else []:
            low = part[0]
            sums = np.zeros((part[-1] + n - low + 1, 64), np.int32)
            np.cumsum(hash_bits(shingles[low:part[-1] + n]), axis=0, out=sums[1:])
            for start, fingerprint in zip(part.tolist(), majority_bits(sums[part - low + n] - sums[part - low], n)):
                for item in self.close(fingerprint):
                    if best.get(item, (0,))[0] == 1:
                        continue
                    window = Counter(shingles[start:start + n].tolist())
                    shared = (window & self.counts[item]).total()
                    similarity = shared / (2 * n - shared)
                    if similarity >= least and similarity > best.get(item, (0,))[0]:
                        best[item] = (similarity, start)
        return best


def _slots(shingles: np.ndarray) -> np.ndarray:
    """Two places of each shingle in the table of groups."""
    return (np.stack([shingles, shingles >> np.uint64(32)]) & np.uint64(SLOTS - 1)).astype(np.int64)


def _may_have(table: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Groups that may have each shingle, as bits: those named at both of its places."""
    return np.bitwise_and.reduce(table[_slots(shingles)])


def _least_shared(n: int, least: float) -> float:
    """Shingles that two windows of ``n`` have in common at least if they are that similar."""
    return np.ceil(2 * n * least / (1 + least) - 1e-9)


def _full_windows(hit: np.ndarray, n: int, least: float) -> np.ndarray:
    """Where windows of ``n`` shingles start that have enough hits to be similar to an item."""
    so_far = np.concatenate([[0], np.cumsum(hit)])
    return np.flatnonzero(so_far[n:] - so_far[:-n] >= _least_shared(n, least)) if n <= len(hit) else np.empty(0, np.int64)


def _passages(n_words: int, hits: dict[int, np.ndarray], lengths: np.ndarray, shingle_words: int, least: float) -> list[list[int]]:
    """First word and end of every passage of a document that is made of windows with enough hits."""
    change = np.zeros(n_words + 1, np.int64)
    for length in lengths[lengths <= n_words].tolist():
        width = min(shingle_words, length)
        starts = _full_windows(hits[width], length - width + 1, least)
        change[starts] += 1
        change[starts + length] -= 1
    return np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2).tolist()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8,
                            shingle_words: int = 5, max_bits: int = 19, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where documents contain a benchmark item, or something very like it.

    Words are runs of letters and digits, without regard to the case of A to Z. Every window
    of a document that is as long as an item gets a SimHash of its shingles. Fingerprints are
    split into four blocks, and items are filed under every value close to one of their blocks,
    so each item within ``max_bits`` is found. Then the shingles themselves are compared, each
    weighted by how often it occurs: shared weight over total weight must reach
    ``least_similarity``. Items shorter than ``shingle_words`` count as one shingle.

    Documents are read once, however many items there are. Items are split into groups, and a
    table of fixed size tells which groups may have a shingle. Only passages with enough
    shingles of one group to reach the similarity are written out; they are joined with that
    group's items, in portions, so that a passage found in very many documents fills no task.

    Returns one row for each document and item found in it: ``id_col``, ``item_col``, first_word,
    n_words, similarity of the best place, the first of equally good ones. Null or empty texts and
    items match nothing; repeated rows give repeated results. A table without matches gives an empty result.
    """
    spark = docs.sparkSession
    id_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    item_arrow = to_arrow_type(item_type)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["text"], PUNCTUATION, lower=True)
            hashes = np.split(words.hashes(), words.first[1:-1]) if len(batch) else []
            slots = [_slots(shingle_hashes(h, min(shingle_words, len(h)))).ravel() if len(h) else [] for h in hashes]
            yield pa.RecordBatch.from_arrays(
                [batch["item"], pa.array([h.tobytes() for h in hashes], pa.binary()), pa.array(slots, pa.list_(pa.int64()))],
                ["item", "words", "slots"])

    items = materialize(spark, benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).mapInArrow(
        hashed, f"item {item_type.simpleString()}, words binary, slots array<long>").where(F.length("words") > 0), "benchmark-items")
    groups = -(-items.count() // ITEMS_AT_ONCE) or 1
    items = items.withColumn("group", F.pmod(F.xxhash64("item", "words"), F.lit(groups)))
    lengths = np.array(sorted(r[0] // 8 for r in items.select(F.length("words")).distinct().collect()), np.int64)
    table = np.zeros(SLOTS, np.uint64)
    bits = (items.select(F.explode("slots").alias("slot"), F.expr(f"shiftleft(1L, int(group % {GROUP_BITS}))").alias("bit"))
            .groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow())  # at most SLOTS rows
    table[bits["slot"].to_numpy()] = bits["bits"].to_numpy().astype(np.int64).view(np.uint64)
    shared = spark.sparkContext.broadcast((table, lengths))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, lengths = shared.value
        # Hits that a document needs at least, by width of shingle: those of the shortest item.
        needed = {min(shingle_words, n): _least_shared(max(1, n - shingle_words + 1), least_similarity) for n in lengths[::-1].tolist()}
        for batch in batches:
            found: list[dict] = []
            for part in blocks(batch["text"]):
                ids = batch["id"][part]
                words = Words.of(batch["text"][part], PUNCTUATION, lower=True)
                hashes = words.hashes()
                enough = np.zeros(len(ids), bool)
                for width, least in needed.items():
                    hits = np.flatnonzero((_may_have(table, shingle_hashes(hashes, width)) > 0) & words.whole(width))
                    enough |= np.bincount(np.searchsorted(words.first, hits, side="right") - 1, minlength=len(ids)) >= least
                for doc in np.flatnonzero(enough).tolist():
                    own = hashes[words.first[doc]:words.first[doc + 1]]
                    masks = {w: _may_have(table, shingle_hashes(own, w)) for w in needed}
                    if not _passages(len(own), {w: m > 0 for w, m in masks.items()}, lengths, shingle_words, least_similarity):
                        continue
                    present = int(np.bitwise_or.reduce(np.concatenate(list(masks.values()))))
                    for bit in (b for b in range(GROUP_BITS) if present >> b & 1):
                        hits = {w: (m >> np.uint64(bit) & np.uint64(1)) > 0 for w, m in masks.items()}
                        runs = _passages(len(own), hits, lengths, shingle_words, least_similarity)
                        if runs:
                            found.append({"id": ids[doc].as_py(), "bit": bit,
                                          "runs": [{"first": a, "words": own[a:b].tobytes()} for a, b in runs]})
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("id", batch.schema.field("id").type), ("bit", pa.int64()),
                ("runs", pa.list_(pa.struct([("first", pa.int64()), ("words", pa.binary())])))]))

    found = materialize(spark, docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        passages, f"id {id_type.simpleString()}, bit long, runs array<struct<first: long, words: binary>>"), "benchmark-passages")
    portions = found.groupBy("bit").agg(F.ceil(F.count(F.lit(1)) / DOCUMENTS_AT_ONCE).alias("portions"))  # at most GROUP_BITS rows
    of_group = materialize(spark, spark.range(groups).select(F.col("id").alias("group"), (F.col("id") % GROUP_BITS).alias("bit"))
                           .join(F.broadcast(portions), "bit"), "benchmark-groups")
    tasks = of_group.agg(F.sum("portions")).first()[0] or 1
    sides = (found.withColumn("nth", F.monotonically_increasing_id()).join(of_group, "bit")
             .select("group", (F.col("nth") % F.col("portions")).alias("portion"), "id", "runs")
             .unionByName(items.join(of_group, "group").select(
                 "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("portions") - 1)).alias("portion"), "item", "words"),
                 allowMissingColumns=True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, by_length, index = None, {}, None
        for batch in batches:
            matches: list[tuple] = []
            for row in batch.to_pylist():
                if key != (row["group"], row["portion"]):
                    key, by_length, index = (row["group"], row["portion"]), {}, None
                if row["runs"] is None:
                    by_length.setdefault(len(row["words"]) // 8, []).append((row["item"], np.frombuffer(row["words"], np.uint64)))
                    continue
                if index is None:
                    index = [_Items(min(shingle_words, length), *zip(*some), max_bits) for length, some in by_length.items()]
                for items in index:
                    best: dict[int, tuple[float, int]] = {}
                    for run in row["runs"]:
                        shingles = shingle_hashes(np.frombuffer(run["words"], np.uint64), items.width)
                        for item, (similarity, start) in items.matches(shingles, least_similarity).items():
                            if similarity > best.get(item, (0,))[0]:
                                best[item] = (similarity, run["first"] + start)
                    matches += [(row["id"], items.ids[item], start, items.n_words, similarity)
                                for item, (similarity, start) in best.items()]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("id", "item", "first_word", "n_words", "similarity"), match)) for match in matches],
                pa.schema([("id", batch.schema.field("id").type), ("item", item_arrow), ("first_word", pa.int64()),
                           ("n_words", pa.int64()), ("similarity", pa.float64())]))

    return (sides.repartition(int(tasks), "group", "portion")
            .sortWithinPartitions("group", "portion", F.col("runs").isNotNull())  # items first
            .mapInArrow(search, f"id {id_type.simpleString()}, item {item_type.simpleString()}, first_word long, n_words long, similarity double")
            .withColumnsRenamed({"id": id_col, "item": item_col}))
