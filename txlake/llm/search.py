"""Ranked lexical search over an index of posting blocks.

Documents are indexed in shards.  A term's postings in a shard lie in blocks;
each block states which pairs of term count and document length in it can score
highest, so its greatest score follows for any corpus statistics.

A search goes through the documents of a shard in order.  Terms whose greatest
scores together stay below the score of the last place are not essential: a
document that has only such terms cannot enter the list.  Documents that have
essential terms are candidates.  For the other terms, the greatest score of a
block rejects most candidates before the block is unpacked.  The best documents
of all shards are then merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake.session import materialize, read_table, scratch_dir

PLACES = 50
SHARD_TERMS = 4_000_000
BLOCK = 128  # postings
STRETCH = 2048  # documents that are scored at a time
QUERIES = 1000  # queries that one task answers for a shard

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Terms are runs of ASCII letters and digits and of all characters outside ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes.maketrans(UPPER.encode(), LOWER.encode()))

# A shard's documents stand in a row without a term: their number in size, that of their terms in last.
INDEX = ("shard long, term string, last long, size long, top_counts array<int>, top_lengths array<int>, postings binary, "
         "ids binary, lengths binary")
COLUMNS = [column.split()[0] for column in INDEX.split(", ")]


def terms(text: Column) -> Column:
    """Distinct terms of a text; none for NULL."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN)
    return F.array_distinct(F.array_remove(words, ""))


def index_shard(shard: int, ids: list[int], docs: list[list[bytes]]) -> pa.RecordBatch:
    """Index of documents given as their terms in order: one row for the documents, then posting blocks by term."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    lengths = np.array(list(map(len, docs)))
    term = np.fromiter(map(numbers.__getitem__, chain.from_iterable(docs)), np.int64, lengths.sum())
    keys, counts = np.unique(term << 32 | np.repeat(np.arange(len(docs)), lengths), return_counts=True)
    term, doc = keys >> 32, keys & 0xFFFFFFFF

    place = np.arange(len(keys)) - np.searchsorted(term, term)
    starts = np.flatnonzero(place % BLOCK == 0)
    sizes = np.diff(np.append(starts, len(keys)))
    gaps = np.diff(doc, prepend=0)
    gaps[starts] = doc[starts]
    packed = np.stack([gaps, counts], axis=1)
    packed = packed.astype("<u2" if packed.max() < 1 << 16 else "<u4")
    width = 2 * packed.itemsize
    postings = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(keys)) * width), pa.py_buffer(packed.tobytes())])

    # Of each block's postings by falling count, those that are shorter than all before can score highest.
    block = np.repeat(np.arange(len(starts)), sizes)
    order = np.lexsort([lengths[doc], -counts, block])
    ranked = lengths[doc][order] - block * (lengths.max() + 1)
    top = order[ranked < np.append(1 << 62, np.minimum.accumulate(ranked)[:-1])]
    cuts = pa.array(np.searchsorted(block[top], np.arange(len(starts) + 1)).astype(np.int32))
    words = pa.array(list(numbers), pa.binary()).cast(pa.string())
    blocks = pa.table({
        "shard": np.full(len(starts), shard), "term": words.take(pa.array(term[starts])), "last": doc[starts + sizes - 1], "size": sizes,
        "top_counts": pa.ListArray.from_arrays(cuts, pa.array(counts[top].astype(np.int32))),
        "top_lengths": pa.ListArray.from_arrays(cuts, pa.array(lengths[doc][top].astype(np.int32))), "postings": postings.cast(pa.binary())})
    held = {"shard": [shard], "last": [int(lengths.sum())], "size": [len(docs)], "ids": [np.array(ids, np.int64).tobytes()], "lengths": [lengths.tobytes()]}
    return pa.concat_tables([pa.table(held), blocks], promote_options="default").select(COLUMNS).combine_chunks().to_batches()[0]


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write the index of ``docs`` below ``folder`` and return it.

    Rows with a term are posting blocks; a row without one lists the ids and
    lengths of a shard's documents.  Every row of ``docs`` is a document of its
    own; rows without an id or without a term are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, held, size = TaskContext.get().partitionId() << 32, [], [], 0

        def close() -> Iterator[pa.RecordBatch]:
            if held:
                yield index_shard(shard, ids, held)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = (text.as_py() or b"").translate(BYTES).split()
                if words:
                    ids.append(doc_id)
                    held.append(words)
                    size += len(words)
                if size >= SHARD_TERMS:
                    yield from close()
                    shard, ids, held, size = shard + 1, [], [], 0
        yield from close()

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return materialize(known.mapInArrow(run, INDEX), f"{folder}/index")


class Postings:
    """The blocks of one term in a shard; ``impacts`` turns counts and lengths into scores without the term's weight."""

    def __init__(self, blocks: dict[str, np.ndarray], lengths: np.ndarray, impacts: Callable):
        self.last, self.top, self.sizes, self.packed = blocks["last"], blocks["top"], blocks["size"], blocks["postings"]
        self.lengths, self.impacts, self.greatest, self.read = lengths, impacts, blocks["top"].max(), {}

    def block(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n not in self.read:
            packed = self.packed[n]
            gaps, counts = np.frombuffer(packed, f"<u{len(packed) // self.sizes[n] // 2}").reshape(-1, 2).T.astype(np.int64)
            docs = gaps.cumsum()
            self.read[n] = docs, self.impacts(counts, self.lengths[docs])
        return self.read[n]

    def blocks(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of several blocks, in order."""
        docs, scores = zip(*map(self.block, numbers.tolist()))
        return np.concatenate(docs), np.concatenate(scores)


def best_documents(lists: list[tuple[int, Postings]], ids: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best documents for weighted terms, best first, equal scores by id."""
    lists = sorted(lists, key=lambda one: one[0] * one[1].greatest)
    reach = np.cumsum([weight * term.greatest for weight, term in lists])  # the greatest score from the first lists together
    best_ids, best_scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for start in range(0, len(ids), STRETCH):
        free = int(np.searchsorted(reach, least))  # lists that are not essential
        scores = np.zeros(min(STRETCH, len(ids) - start), np.int64)
        for weight, term in lists[free:]:
            first, last = np.searchsorted(term.last, [start, start + len(scores) - 1])
            if first < len(term.last):
                docs, impacts = term.blocks(np.arange(first, min(last + 1, len(term.last))))
                here = slice(*np.searchsorted(docs, [start, start + len(scores)]))
                scores[docs[here] - start] += weight * impacts[here]
        found = np.flatnonzero(scores)
        for n in reversed(range(free)):
            weight, term = lists[n]
            block = np.searchsorted(term.last, found + start)
            can_add = weight * np.append(term.top, 0)[block] + (reach[n - 1] if n else 0)
            kept = scores[found] + can_add >= least
            found, block = found[kept], block[kept]
            held = np.unique(block[block < len(term.last)])
            if len(held):
                docs, impacts = term.blocks(held)
                at = np.searchsorted(docs, found + start).clip(max=len(docs) - 1)
                met = docs[at] == found + start
                scores[found[met]] += weight * impacts[at[met]]
        found = found[scores[found] >= least]
        best_ids, best_scores = np.append(best_ids, ids[found + start]), np.append(best_scores, scores[found])
        order = np.lexsort([best_ids, -best_scores])[:places]
        best_ids, best_scores = best_ids[order], best_scores[order]
        if len(order) == places:
            least = int(best_scores[-1])
    return best_ids, best_scores


def search(index: DataFrame, queries: DataFrame, folder: str, places: int = PLACES) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for each query (``item_id``, ``text``).

    Scores are whole numbers in the manner of BM25 and always above 0; a query
    without a known term finds nothing.  Repeated ids, and those that are NULL,
    are one query each with the terms of all its rows.  What is known of the
    queries' terms is written below ``folder``.
    """
    shards, blocks = index.where("term is null"), index.where("term is not null")
    n_docs, n_terms = shards.agg(F.sum("size"), F.sum("last")).first()
    wanted = queries.select(F.col("item_id").cast("long"), F.explode(terms(F.col("text"))).alias("term")).distinct()
    groups = F.pmod(F.xxhash64("item_id"), F.lit(-(-queries.count() // QUERIES) or 1)).alias("queries")
    wanted = materialize(wanted.select("item_id", "term", groups), f"{folder}/queries")

    holding = blocks.join(wanted.select("term").distinct(), "term").groupBy("term").agg(F.sum("size").alias("held"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * (n_docs or 0) + 2) / (2 * F.col("held") + 1)))
    weighted = materialize(wanted.join(holding, "term").withColumn("weight", weight).where("weight > 0"), f"{folder}/weights")
    asked = weighted.groupBy("queries", "item_id").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    asked = asked.groupBy("queries").agg(F.collect_list(F.struct("item_id", "terms")).alias("asked"))

    def impacts(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * counts // (1000 * counts + 20 * (50 + 50 * lengths * n_docs // n_terms))

    def run(postings: pa.Table, shard: pa.Table) -> pa.Table:
        ids, lengths = (np.frombuffer(shard[name][0].as_py(), np.int64) for name in ("ids", "lengths"))
        postings = postings.sort_by([("term", "ascending"), ("last", "ascending")]).combine_chunks()
        tops = postings["top_counts"].combine_chunks()
        made = impacts(tops.flatten().to_numpy().astype(np.int64), postings["top_lengths"].combine_chunks().flatten().to_numpy().astype(np.int64))
        cuts = np.append(0, np.cumsum(tops.value_lengths().to_numpy()))[:-1]
        columns = {"last": postings["last"].to_numpy(), "size": postings["size"].to_numpy(),
                   "top": np.maximum.reduceat(made, cuts) if len(made) else made, "postings": np.array(postings["postings"].to_pylist(), object)}
        words = postings["term"].to_pylist()
        starts = [n for n, word in enumerate(words) if not n or word != words[n - 1]]
        known = {words[a]: Postings({name: column[a:b] for name, column in columns.items()}, lengths, impacts)
                 for a, b in zip(starts, [*starts[1:], len(words)])}
        items, places_of, scores_of = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for query in shard["asked"][0].as_py():
            lists = [(t["weight"], known[t["term"]]) for t in query["terms"] if t["term"] in known]
            found, scores = best_documents(lists, ids, places)
            items += [query["item_id"]] * len(found)
            places_of.append(found)
            scores_of.append(scores)
        return pa.table({"item_id": pa.array(items, pa.int64()), "doc_id": np.concatenate(places_of), "score": np.concatenate(scores_of)})

    needed = blocks.join(weighted.select("queries", "term").distinct(), "term")
    # Every shard answers every group of queries.
    pairs = shards.select("shard", "ids", "lengths").crossJoin(asked).toDF("in_shard", "ids", "lengths", "group", "asked")
    found = needed.groupBy("shard", "queries").cogroup(pairs.groupBy("in_shard", "group")).applyInArrow(run, "item_id long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= places).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    folder = scratch_dir(spark, "search")
    return search(build_index(read_table(spark, tables_dir, "documents"), folder), read_table(spark, tables_dir, "benchmark"), folder)
