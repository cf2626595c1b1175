"""Passages that occur in several documents, found by the windows of words they share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.words import Words, blocks, gather, shingle_hashes, sliding_min, span_hashes
from clickstar.session import materialize

#: Neighbouring words that choose a window's bucket.
MINIMISER_WORDS = 3
#: Documents sampled to find minimisers that very many documents share.
SAMPLED_DOCUMENTS = 20_000
#: Share of the sampled documents from which a minimiser counts as such.
COMMON_SHARE = 0.002

#: Bytes of text whose runs of windows are packed and compressed together.
PACKED_BYTES = 2_000_000
#: Different windows of one bucket that a task remembers; what exceeds them is sorted by the windows themselves.
WINDOWS_AT_ONCE = 200_000

_RUNS = pa.schema([("bucket", pa.int32()), ("id", pa.int64()), ("first", pa.int32()), ("windows", pa.int32()),
                   ("words", pa.binary())])
_RUN_COLUMNS = "bucket int, id long, first int, windows int, words binary"


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def _runs(ids: pa.Array, texts: pa.Array, window: int, common: np.ndarray) -> pa.RecordBatch:
    """Runs of windows with the same minimiser, each with its words as one string."""
    words = Words.of(texts)
    hashes = words.hashes()
    whole = words.whole(window)
    if not whole.any():
        return _batch([], _RUNS)
    bucket = sliding_min(shingle_hashes(hashes, MINIMISER_WORDS), window - MINIMISER_WORDS + 1)
    new = np.ones(len(whole), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | ~whole[:-1]
    if len(common):  # windows of a common minimiser travel alone, by their own hash
        alone = np.isin(bucket, common)
        new |= alone
        new[1:] |= alone[:-1]
        bucket = np.where(alone, shingle_hashes(hashes, window), bucket)
    edge = np.flatnonzero(np.append(new | ~whole, True))
    first, n = edge[:-1], np.diff(edge)
    first, n = first[whole[first]], n[whole[first]]
    order = np.argsort(bucket[first], kind="stable")  # like strings side by side compress well
    first, n = first[order], n[order]

    joined, at = words.spaced()
    start, end = at[first], at[first + n + window - 1] - 1
    text = np.searchsorted(words.first, first, side="right") - 1
    doc = np.asarray(ids)[text]
    # Of equal strings only the earliest document's travels; the others' windows are repeats.
    by_doc = np.lexsort((doc, span_hashes(joined, start, end)))
    same = span_hashes(joined, start, end)[by_doc]
    head = np.maximum.accumulate(np.where(np.concatenate([[True], same[1:] != same[:-1]]), np.arange(len(same)), 0))
    later = np.flatnonzero(doc[by_doc] != doc[by_doc[head]])
    settled = np.zeros(len(first), bool)
    for a, b in zip(by_doc[later].tolist(), by_doc[head[later]].tolist()):
        settled[a] = np.array_equal(joined[start[a]:end[a]], joined[start[b]:end[b]])
    to = np.concatenate([[0], np.cumsum(np.where(settled, 0, end - start))])
    strings = pa.Array.from_buffers(pa.binary(), len(first), [
        pa.py_buffer(np.packbits(~settled, bitorder="little")), pa.py_buffer(to.astype(np.int32)),
        pa.py_buffer(joined[gather(start, to)])])
    return pa.RecordBatch.from_arrays([
        pa.array((bucket[first] >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array(doc),
        pa.array((first - words.first[text]).astype(np.int32)), pa.array(n.astype(np.int32)), strings], schema=_RUNS)


def _packer(window: int, common: np.ndarray, parts: int):
    """Runs of windows, packed by the part of all buckets that they go to."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fast = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            for some in blocks(batch["text"], PACKED_BYTES):
                ids, texts, rows = batch["id"][some], batch["text"][some], []
                runs = pa.Table.from_batches([_runs(ids[p], texts[p], window, common) for p in blocks(texts)], _RUNS)
                runs = runs.sort_by("bucket").combine_chunks()
                part = np.asarray(runs["bucket"]) % parts
                order = np.argsort(part, kind="stable")
                at = np.searchsorted(part[order], np.arange(parts + 1))
                for k in np.flatnonzero(np.diff(at)).tolist():
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, _RUNS, options=fast) as out:
                        out.write_table(runs.take(order[at[k]:at[k + 1]]))
                    rows.append((k, sink.getvalue().to_pybytes()))
                yield _batch(rows, pa.schema([("part", pa.int32()), ("packed", pa.binary())]))

    return pack


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch["packed"]:
            yield from pa.ipc.open_stream(packed.as_buffer())


def _common_minimisers(docs: DataFrame, window: int) -> np.ndarray:
    """Minimisers that a notable share of sampled documents contain: a bounded list."""
    total = docs.count()
    if not total:
        return np.empty(0, np.uint64)
    sample = docs.sample(min(1.0, SAMPLED_DOCUMENTS / total), seed=1)
    minimisers = sample.mapInArrow(_minimisers(window), "minimiser long")
    rows = (minimisers.groupBy("minimiser").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > max(2, COMMON_SHARE * min(total, SAMPLED_DOCUMENTS))).select("minimiser").collect())
    return np.array([r.minimiser for r in rows], np.int64).view(np.uint64)


def _minimisers(window: int):
    """The distinct minimisers of each document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch["text"]):
                words = Words.of(batch["text"][part])
                whole = words.whole(window)
                low = sliding_min(shingle_hashes(words.hashes(), MINIMISER_WORDS), window - MINIMISER_WORDS + 1)[:len(whole)]
                text = np.searchsorted(words.first, np.flatnonzero(whole), side="right")
                pairs = np.unique(np.column_stack([text.astype(np.uint64), low[whole]]), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1].copy().view(np.int64))], ["minimiser"])

    return find


def _repeats(window: int):
    """Which windows an earlier document has too, for rows sorted by bucket and document.

    A row with ``words`` is a window that a full bucket could not remember: nothing is known about it yet.
    """
    def cut(packed: bytes) -> list[bytes]:
        ends = np.cumsum([len(w) + 1 for w in packed.split(b" ")]) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        return [packed[a:b] for a, b in zip(starts, ends[window - 1:].tolist())]

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, waiting, seen = None, [], {}
        for batch in batches:
            found: list[tuple] = []
            b, doc = np.asarray(batch["bucket"]), np.asarray(batch["id"])
            # Buckets that hold one document only say nothing, unless they go on in another batch.
            edge = np.flatnonzero(np.concatenate([[True], b[1:] != b[:-1], [True]])) if len(b) else np.zeros(1, int)
            alone = doc[edge[:-1]] == doc[edge[1:] - 1]
            alone[:1] = alone[-1:] = False
            some = batch.filter(pa.array(~np.repeat(alone, np.diff(edge)) | ~np.asarray(batch["words"].is_valid())))
            for b, doc, first, n, packed in zip(*(c.to_pylist() for c in some.columns)):
                if packed is None:
                    found.append((doc, first, n, None))
                    continue
                if b != bucket:
                    bucket, waiting, seen = b, [], {}
                waiting.append((doc, first, packed))
                if not seen and waiting[0][0] == doc:
                    continue  # cut only when another document shares the bucket
                for doc, first, packed in waiting:
                    run = 0
                    for i, w in enumerate(cut(packed)):
                        earlier = seen.get(w)
                        if earlier is None and len(seen) < WINDOWS_AT_ONCE:
                            seen[w] = doc
                        elif earlier is None:
                            found.append((doc, first + i, 1, w))
                        if earlier is not None and earlier != doc:
                            run += 1
                        elif run:
                            found.append((doc, first + i - run, run, None))
                            run = 0
                    if run:
                        found.append((doc, first + i + 1 - run, run, None))
                waiting = []
            yield _batch(found, pa.schema([("id", pa.int64()), ("first", pa.int32()), ("windows", pa.int32()), ("words", pa.binary())]))

    return repeats


def _rest(window: int):
    """Word counts, and the text without the words that repeated windows cover."""
    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist()):
                words = text.encode().split()
                if ranges:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, [r["first"] for r in ranges], 1)
                    np.add.at(edge, [r["first"] + r["windows"] + window - 1 for r in ranges], -1)
                    kept = [w for w, covered in zip(words, np.cumsum(edge).tolist()) if not covered]
                else:
                    kept = words
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            counts = _batch(out, pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch["id"], *counts.columns], ["id", *counts.schema.names])

    return rest


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Every text without the passages that a document with a smaller identifier has too.

    Words are what stands between ASCII white space. A passage is removed where a window of
    ``window`` consecutive words also starts in an earlier document; windows are judged on the
    texts as given.

    The lowest hash among a window's runs of three words, its minimiser, names its bucket.
    Consecutive windows with the same minimiser travel there as one packed string, compressed
    together with others for the same part of the buckets. A bucket is sorted by document, so the first document with a window is met first, and every later one
    is a repeat; windows are compared word for word. Copies within a batch are settled before
    the shuffle. Minimisers that very many documents share, found in a sample, do not fill a
    bucket: their windows travel singly, by their own hash. The sample changes no result. A task remembers
    ``WINDOWS_AT_ONCE`` windows of a bucket; any others are joined on the windows themselves.

    ``id_col`` holds unique longs. Returns it with n_words, n_removed, kept_text (kept words
    joined by a space): one row per input row. A null text counts as empty; rows that share an
    identifier count as one document with several texts, each cut by the others' ranges; null
    identifiers keep their whole text. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = texts.where("id is not null")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = known.mapInArrow(_packer(window, _common_minimisers(known, window), parts), "part int, packed binary")
    judged = (packed.repartitionById(parts, "part").mapInArrow(_unpack, _RUN_COLUMNS)
              .sortWithinPartitions("bucket", "id")
              .mapInArrow(_repeats(window), "id long, first int, windows int, words binary"))
    judged = materialize(spark, judged, "repeated-windows")
    unknown = judged.where("words is not null")
    late = (unknown.join(unknown.groupBy("words").agg(F.min("id").alias("earliest")), "words").where("id > earliest")
            .select("id", "first", "windows"))
    ranges = (judged.where("words is null").select("id", "first", "windows").unionByName(late)
              .groupBy("id").agg(F.collect_list(F.struct("first", "windows")).alias("ranges")))
    return (texts.join(ranges, "id", "left")
            .mapInArrow(_rest(window), "id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))
