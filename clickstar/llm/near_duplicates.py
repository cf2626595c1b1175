"""Near duplicates by SimHash: fingerprints that differ in a few bits only."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.components import connected_components
from clickstar.llm.words import hash_bits, majority_bits
from clickstar.session import materialize

#: Blocks in which close fingerprints agree at least; more make keys longer and buckets smaller.
AGREEING_BLOCKS = 3


def simhash(text: Column, shingle_words: int) -> Column:
    """64-bit SimHash of a text's word shingles, as a long.

    Words are what stands between ASCII white space, after lower-casing A to Z. A text
    with fewer words is one shingle; one without words, or a null, has fingerprint 0.
    """
    def fingerprint(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                           for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1:].tolist())], np.uint64)
        counts = sum(hash_bits(hashes[i:i + 65_536]).sum(axis=0, dtype=np.int64)
                     for i in range(0, len(hashes), 65_536))
        return int(majority_bits(counts, len(hashes)).astype(np.int64))

    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t) for t in texts], dtype="int64")

    return F.pandas_udf(fingerprints, "long")(text)


def _block_masks(blocks: int, agreeing: int) -> list[int]:
    """Bit masks of every choice of ``agreeing`` among ``blocks`` parts of 64 bits, as signed longs."""
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    part = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = (sum(chosen) for chosen in combinations(part, agreeing))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


class _Merged:
    """Which rows of a batch are known to be connected."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.label[a] != self.label[b]

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while (apart := self.apart(a, b)).any():
            one, two = self.label[a[apart]], self.label[b[apart]]
            root = np.arange(len(self.label))
            np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
            while (root[root] != root).any():
                root = root[root]
            self.label = root[self.label]


def _spanning_links(node: np.ndarray, bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the close rows of one bucket: each row found is compared only with those not found yet."""
    todo: list[tuple[int, int]] = []
    while len(node):
        if not todo:
            todo, node, bits = [(node[0], bits[0])], node[1:], bits[1:]
        one, its_bits = todo.pop()
        close = np.bitwise_count((bits ^ its_bits).view(np.uint64)) <= max_bits
        if close.any():
            found = node[close]
            yield np.full(len(found), one), found
            todo += zip(found, bits[close])
            node, bits = node[~close], bits[~close]


#: Rows of a bucket up to which all buckets of a batch are compared at once.
SMALL_BUCKET = 32


def _bucket_links(mask: np.ndarray, key: np.ndarray, node: np.ndarray, bits: np.ndarray,
                  max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within the buckets (mask, key) of rows that are sorted by bucket."""
    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (mask[1:] != mask[:-1])])
    sizes = np.diff(np.r_[starts, len(key)])
    merged = _Merged(len(key))
    left, step = np.flatnonzero(np.repeat(sizes <= SMALL_BUCKET, sizes)), 1
    while True:
        left = left[left + step < len(key)]
        left = left[(key[left] == key[left + step]) & (mask[left] == mask[left + step])]
        if not len(left):
            break
        right = left + step
        close = merged.apart(left, right)
        close[close] = np.bitwise_count((bits[left] ^ bits[right])[close].view(np.uint64)) <= max_bits
        if close.any():
            merged.join(left[close], right[close])
            yield node[left[close]], node[right[close]]
        step += 1
    large = sizes > SMALL_BUCKET
    for start, size in zip(starts[large], sizes[large]):
        yield from _spanning_links(node[start:start + size], bits[start:start + size], max_bits)


def _compare_buckets(keyed: DataFrame, max_bits: int, crowded: int | None = None) -> DataFrame:
    """Links a, b within each bucket; rows of a bucket with more than ``crowded`` come back as they are.

    ``keyed`` has mask, key, node, fingerprint. In the result mask is null for a link; a row that comes back
    has its node as a, its fingerprint as b, and its mask.
    """
    def batch_of(a: np.ndarray, b: np.ndarray, mask: np.ndarray | None = None) -> pa.RecordBatch:
        masks = pa.nulls(len(a), pa.int32()) if mask is None else pa.array(mask, pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), masks], ["a", "b", "mask"])

    def links(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(rows[0]) and (found := list(_bucket_links(*rows, max_bits))):
            yield batch_of(*(np.concatenate(side) for side in zip(*found)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []  # the last bucket's rows so far: more may follow
        passed_on = None  # the last bucket, if it is crowded
        for batch in batches:
            rows = [np.asarray(c) for c in batch.columns]
            if passed_on is not None:
                more = (rows[0] == passed_on[0]) & (rows[1] == passed_on[1])
                if more.any():
                    yield batch_of(rows[2][more], rows[3][more], rows[0][more])
                    rows = [c[~more] for c in rows]
            if not len(rows[0]):
                continue
            last = (rows[0][-1], rows[1][-1])
            start = int(np.argmax((rows[0] == last[0]) & (rows[1] == last[1])))
            if start or not held or (held[0][0][0], held[0][1][0]) != last:
                yield from links([np.concatenate(c) for c in zip(*held, [c[:start] for c in rows])])
                held, passed_on = [], None
            held.append([c[start:] for c in rows])
            if crowded is not None and sum(len(h[0]) for h in held) > crowded:
                for mask, _, node, bits in held:
                    yield batch_of(node, bits, mask)
                held, passed_on = [], last
        if held:
            yield from links([np.concatenate(c) for c in zip(*held)])

    return (keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInArrow(compare, "a long, b long, mask int"))


def _finer_keys(crowd: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """Keys for rows of crowded buckets, which already agree in the bits of their mask.

    Of the other bits, one half differs in at most half of ``max_bits`` places. Two such halves
    turn into the same value when each has at most half of those places flipped, so every row gets
    a key for each way to do that.
    """
    flips = range((max_bits // 2 + 1) // 2 + 1)
    halves = []
    for mask in masks:
        free = [bit for bit in range(64) if not mask >> bit & 1]
        for half in (free[::2], free[1::2]):
            kept = (mask & (1 << 64) - 1) | sum(1 << bit for bit in half)
            halves.append((kept, [sum(1 << bit for bit in chosen) for n in flips for chosen in combinations(half, n)]))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, bits, mask = (np.asarray(c) for c in batch.columns)
            for m in np.unique(mask):
                nodes, prints = node[mask == m], bits[mask == m]
                for part in (2 * int(m), 2 * int(m) + 1):
                    kept, changes = halves[part]
                    for change in changes:
                        key = (prints.view(np.uint64) & np.uint64(kept)) ^ np.uint64(change)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(key), part, np.int32)), pa.array(key.view(np.int64)), pa.array(nodes), pa.array(prints)],
                            ["mask", "key", "node", "fingerprint"])

    return crowd.select("a", "b", "mask").mapInArrow(keys, "mask int, key long, node long, fingerprint long")


def close_pairs(fingerprints: DataFrame, max_bits: int, crowded: int = 50_000) -> DataFrame:
    """Links a, b that connect all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has node and fingerprint, each fingerprint once. With three blocks more
    than ``max_bits``, two close fingerprints agree in at least three whole blocks, so they
    share one of the keys made of three blocks. Rows with the same key lie side by side after
    a sort, and a task compares them as arrays. It returns a link only where it joins what was
    apart, so a dense group of n fingerprints gives about n links, not all pairs.

    A key with more than ``crowded`` rows isn't compared in one task: its rows get finer keys, which
    spread them over many tasks and still bring every close pair together.
    """
    masks = _block_masks(max_bits + AGREEING_BLOCKS, AGREEING_BLOCKS)
    keyed = fingerprints.select("node", "fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(masks)))).alias("k")).select("k.mask", "k.key", "node", "fingerprint")
    compared = materialize(fingerprints.sparkSession, _compare_buckets(keyed, max_bits, crowded), "simhash-links")
    finer = _finer_keys(compared.where(F.col("mask").isNotNull()), masks, max_bits)
    return (compared.where(F.col("mask").isNull()).select("a", "b")
            .unionByName(_compare_buckets(finer, max_bits).select("a", "b")))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document.

    Documents whose SimHash fingerprints differ in at most ``max_bits`` bits are linked; a
    group is what links connect. Every distinct fingerprint is one node, so copies cost
    nothing more. ``id_col`` holds longs.

    Returns ``id_col``, fingerprint (16 hex digits), component_id (smallest identifier of the
    group): one row per input row. Rows that repeat an identifier each get the group of their own
    text; component_id is null only where no row of a group has an identifier. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    prints = materialize(spark, docs.select(
        F.col(id_col).cast("long").alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")), "simhash")
    nodes = materialize(spark, prints.groupBy("fingerprint").agg(F.min("id").alias("lowest"))
                        .withColumn("node", F.col("fingerprint")), "simhash-nodes")
    grouped = (nodes.join(connected_components(close_pairs(nodes, max_bits)), "node", "left")
               .select("fingerprint", "lowest", F.coalesce("component", "node").alias("component")))
    groups = (grouped.join(grouped.groupBy("component").agg(F.min("lowest").alias("component_id")), "component")
              .select("fingerprint", "component_id"))
    return (prints.join(groups, "fingerprint", "left")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
