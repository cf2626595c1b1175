"""Ranked search: the documents that best match each item, by the terms they share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickstar.llm.words import PUNCTUATION, Words, blocks
from clickstar.session import materialize

#: Buckets that terms fall into; one byte for each travels to every task, however many terms there are.
BUCKETS = 1 << 20
#: Owners take terms by the share of documents that hold them: first the rarest, last the most frequent.
OWNER_SHARES = (1 / 64, 1 / 8, 1)
#: Documents, and items, whose scores are added up together.
DOCUMENTS_AT_ONCE, ITEMS_AT_ONCE = 8192, 256
#: Term counts kept in a task before they are passed on.
COUNTS_AT_ONCE = 1_000_000
#: Above the share of a term's weight that any document earns.
MOST_SHARE = 1_000_000

_NO_ID = np.iinfo(np.int64).max


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all terms, the text that each stands in, and the number of terms of every text."""
    words = Words.of(texts, PUNCTUATION, lower=True)
    n = np.diff(words.first)
    return words.hashes(), np.repeat(np.arange(len(n)), n), n


def _bucket(terms: np.ndarray) -> np.ndarray:
    return terms.view(np.int64) & (BUCKETS - 1)


def _held(terms: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each term that each text holds, by term: the term, the text, and how often it occurs there."""
    distinct, which = np.unique(terms, return_inverse=True)
    width = int(text.max(initial=0)) + 1
    pairs, times = np.unique(which * width + text, return_counts=True)
    return distinct[pairs // width], pairs % width, times


def _item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of every item."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch["text"]):
                terms, text, _ = _held(*_terms(batch["text"][part])[:2])
                yield pa.RecordBatch.from_arrays([batch["item"][part].take(pa.array(text)), pa.array(terms.view(np.int64))],
                                                 ["item", "term"])

    return items.select("item", "text").mapInArrow(find, "item long, term long")


def _count(asked: np.ndarray):
    """How many documents hold each term that may be asked for; all documents and terms under a null term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.uint64), np.empty(0, np.int64)]
        documents = words = 0

        def rows(terms: pa.Array, n: pa.Array, words: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([terms, n, words], ["term", "documents", "words"])

        for batch in batches:
            for part in blocks(batch["text"]):
                terms, text, n = _terms(batch["text"][part])
                documents, words = documents + int((n > 0).sum()), words + len(terms)
                some = asked[_bucket(terms)] > 0
                new, n = np.unique(_held(terms[some], text[some])[0], return_counts=True)
                found, which = np.unique(np.concatenate([held[0], new]), return_inverse=True)
                held = [found, np.bincount(which, np.concatenate([held[1], n]), len(found)).astype(np.int64)]
            if len(held[0]) > COUNTS_AT_ONCE:
                yield rows(pa.array(held[0].view(np.int64)), pa.array(held[1]), pa.nulls(len(held[0]), pa.int64()))
                held = [held[0][:0], held[1][:0]]
        yield rows(pa.array(held[0].view(np.int64)), pa.array(held[1]), pa.nulls(len(held[0]), pa.int64()))
        yield rows(pa.nulls(1, pa.int64()), pa.array([documents]), pa.array([words]))

    return count


def _post(owner_of: np.ndarray, documents: int, words: int):
    """Postings of a slice of documents for every owner: terms in order, and who holds each with what share."""
    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        ids, found, held = [], [], 0
        for batch in batches:
            for part in blocks(batch["text"]):
                terms, text, n = _terms(batch["text"][part])
                some = owner_of[_bucket(terms)] > 0
                terms, doc, times = _held(terms[some], text[some])
                length = 10 + 90 * n[doc] * documents // words
                found.append((terms, doc + held, 1_000_000_000 * times // (1000 * times + 8 * length)))
                ids.append(np.asarray(batch["id"][part].fill_null(_NO_ID)))
                held += len(n)
                if held >= DOCUMENTS_AT_ONCE:
                    yield ids, found
                    ids, found, held = [], [], 0
        if held:
            yield ids, found

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, (ids, found) in enumerate(slices(batches)):
            terms, doc, share = (np.concatenate(c) for c in zip(*found))
            terms = terms.view(np.int64)
            order = np.argsort(terms, kind="stable")
            terms, doc, share = terms[order], doc[order], share[order]
            owner = owner_of[_bucket(terms)]
            name = (TaskContext.get().partitionId() << 32) + k
            yield pa.RecordBatch.from_pylist([
                {"slice": name, "owner": o, "ids": np.concatenate(ids), "terms": own,
                 "at": np.append(at, (owner == o).sum()).astype(np.int32),
                 "docs": doc[owner == o].astype(np.int32), "shares": share[owner == o].astype(np.int32)}
                for o in range(1, len(OWNER_SHARES) + 1)
                for own, at in [np.unique(terms[owner == o], return_index=True)]],
                pa.schema([("slice", pa.int64()), ("owner", pa.int32()), ("ids", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64())),
                           ("at", pa.list_(pa.int32())), ("docs", pa.list_(pa.int32())), ("shares", pa.list_(pa.int32()))]))

    return post


_POSTED = "slice long, owner int, ids array<long>, terms array<long>, at array<int>, docs array<int>, shares array<int>"
_BUNDLE = pa.schema([("slice", pa.int64()), ("bundle", pa.int64()), ("items", pa.list_(pa.int64())),
                     ("wants", pa.list_(pa.struct([("item", pa.int32()), ("term", pa.int64()), ("weight", pa.int64()), ("owner", pa.int32())]))),
                     ("item", pa.list_(pa.int32())), ("doc", pa.list_(pa.int32())), ("score", pa.list_(pa.int64()))])
_BUNDLE_COLUMNS = ("slice long, bundle long, items array<long>, wants array<struct<item:int,term:long,weight:long,owner:int>>, "
                   "item array<int>, doc array<int>, score array<long>")


def _visit(owner: int, top: int):
    """A bundle of items visits the owner of some terms, who adds what they earn to the documents' scores."""
    def values(table: pa.Table, name: str) -> np.ndarray:
        return np.asarray(table[name].combine_chunks().flatten())

    def visit(bundle: pa.Table, posted: pa.Table) -> pa.Table:
        last = owner == len(OWNER_SHARES)
        empty = _BUNDLE.empty_table() if not last else _FOUND.empty_table()
        if not len(bundle) or not len(posted):
            return empty
        items, ids = values(bundle, "items"), values(posted, "ids")
        wants = bundle["wants"].combine_chunks().flatten()
        item, term, weight, whose = (np.asarray(wants.field(c)) for c in ("item", "term", "weight", "owner"))
        scores = np.zeros((len(items), len(ids)), np.int64)
        scores[values(bundle, "item"), values(bundle, "doc")] = values(bundle, "score")
        terms, at, docs, shares = (values(posted, c) for c in ("terms", "at", "docs", "shares"))
        place = np.searchsorted(terms, term)
        here = np.flatnonzero(whose == owner)
        here = here[place[here] < len(terms)]
        here = here[terms[place[here]] == term[here]]
        for i, p, w in zip(item[here].tolist(), place[here].tolist(), weight[here].tolist()):
            scores[i, docs[at[p]:at[p + 1]]] += w * shares[at[p]:at[p + 1]].astype(np.int64)
        # A document leaves when the terms still to come can't lift it to the best ``top`` of this slice.
        to_come = np.bincount(item[whose > owner], weight[whose > owner], len(items)).astype(np.int64) * MOST_SHARE
        least = np.partition(scores, -top, axis=1)[:, -top] if len(ids) > top else np.zeros(len(items), np.int64)
        item, doc = np.nonzero((scores > 0) & (scores >= (least - to_come)[:, None]))
        score = scores[item, doc]
        if not last:
            one = {"item": [item.astype(np.int32)], "doc": [doc.astype(np.int32)], "score": [score]}
            kept = bundle.select(["slice", "bundle", "items", "wants"])
            return pa.Table.from_arrays([*kept.columns, *(pa.array(one[f.name], f.type) for f in list(_BUNDLE)[4:])], schema=_BUNDLE)
        order = np.lexsort((ids[doc], -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        best = rank < top
        return pa.Table.from_arrays([pa.array(items[item[best]]), pa.array(ids[doc[best]]), pa.array(score[best])], schema=_FOUND)

    return visit


_FOUND = pa.schema([("item", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents for every item, by the terms that both hold.

    Terms are runs of letters and digits, without regard to the case of A to Z. A term weighs more the fewer
    documents hold it; a document earns a share of the weight that grows with how often it holds the term and
    falls with its length (BM25 in whole numbers, so results don't depend on the order of additions).

    Terms belong to owners, the rare ones to the first. Documents are indexed in slices, and each owner
    holds the postings of its terms for every slice. Items travel in bundles from owner to owner, with the scores of
    the documents found so far; the last owner picks the best of a slice, and the best of all slices win.
    A document leaves a bundle early only where it can't be among the best any more.

    ``id_col`` holds longs. Returns ``item_col``, rank (from 1), ``id_col``, score (above 0); equal scores by ascending
    ``id_col``, null last. Rows without text hold no term. Repeated rows of ``docs`` are ranked one by one; repeated rows of
    ``queries`` count once, and different texts under one identifier are ranked separately. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = materialize(spark, queries.select(F.col(item_col).alias("name"), F.col(item_text_col).alias("text")).distinct()
                        .withColumn("item", F.monotonically_increasing_id()), "search-items")
    item_terms = materialize(spark, _item_terms(items), "search-terms")
    bucket = F.col("term").bitwiseAND(F.lit(BUCKETS - 1)).alias("bucket")

    def by_bucket(rows: list) -> np.ndarray:
        table = np.zeros(BUCKETS, np.uint8)
        table[[r[0] for r in rows]] = [r[1] for r in rows]
        return table

    asked = by_bucket(item_terms.select(bucket, F.lit(1)).distinct().collect())
    counts = materialize(spark, texts.mapInArrow(_count(asked), "term long, documents long, words long")
                         .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")), "search-counts")
    documents, words = next(iter(counts.where("term is null").select("documents", "words").collect()), (0, 0))
    rarity = F.sum("documents") / max(documents, 1)
    owner = F.lit(len(OWNER_SHARES))
    for i in range(len(OWNER_SHARES) - 1, 0, -1):
        owner = F.when(rarity <= OWNER_SHARES[i - 1], i).otherwise(owner)
    owners = counts.where("term is not null").groupBy(bucket).agg(owner.cast("int").alias("owner"))
    owner_of = by_bucket(owners.collect())
    posted = materialize(spark, texts.mapInArrow(_post(owner_of, documents, max(words, 1)), _POSTED), "search-postings")

    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("documents") + 1)))
    weighted = (item_terms.join(counts.where("term is not null").select("term", weight.alias("weight")), "term").where("weight > 0")
                .withColumn("bucket", bucket).join(owners, "bucket"))
    bundles = -(-items.count() // ITEMS_AT_ONCE) or 1
    bundle = F.pmod(F.xxhash64("item"), F.lit(bundles))
    by_item = weighted.groupBy("item").agg(F.collect_list(F.struct("term", "weight", "owner")).alias("wants"))
    wants = (by_item.groupBy(bundle.alias("bundle")).agg(F.collect_list(F.struct("item", "wants")).alias("own"))
             .select("bundle", F.col("own.item").alias("items"), F.flatten(F.transform("own", lambda o, i: F.transform(
                 o["wants"], lambda t: F.struct(i.alias("item"), t["term"].alias("term"), t["weight"].alias("weight"),
                                                t["owner"].alias("owner"))))).alias("wants")))
    per_bundle = posted.withColumn("bundle", F.explode(F.sequence(*(F.lit(b).cast("long") for b in (0, bundles - 1)))))
    none = [F.array().cast(f"array<{kind}>").alias(name) for name, kind in (("item", "int"), ("doc", "int"), ("score", "long"))]
    travelling = (per_bundle.where("owner = 1").select(F.col("slice").alias("slice"), F.col("bundle").alias("bundle"))
                  .join(wants, "bundle").select("slice", "bundle", "items", "wants", *none))
    for o in range(1, len(OWNER_SHARES) + 1):
        columns = _BUNDLE_COLUMNS if o < len(OWNER_SHARES) else "item long, id long, score long"
        travelling = (travelling.groupBy("slice", "bundle")
                      .cogroup(per_bundle.where(F.col("owner") == o).groupBy("slice", "bundle"))
                      .applyInArrow(_visit(o, top), columns))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return (travelling.withColumn("rank", rank).where(F.col("rank") <= top)
            .join(items.select("item", "name"), "item")
            .select(F.col("name").alias(item_col), "rank", F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_col), "score"))
