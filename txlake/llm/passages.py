"""Substring deduplication: passages that repeat, exactly or nearly, across documents.

A paragraph ends with a long sentence or line; short ones are joined to what
follows, and longer stretches also end at places chosen by their words.  Only the
words nearby decide where it ends, so a passage falls into the same paragraphs
wherever it is pasted, apart from its edges.  Paragraphs with a common MinHash
band are compared by the exact Jaccard similarity of their word shingles, similar
ones are joined into components, and each component keeps its first paragraph.
A run of repeated paragraphs is extended over the words on both sides that the
first document has as well.  Only runs with enough words count, so stock
sentences stay.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import chain
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake.llm.components import connected_components
from txlake.session import materialize, read_table, scratch_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
LONG_SENTENCE = 8  # words from which a sentence or line ends its paragraph
PASSAGE_WORDS = 25  # words a run of repeated paragraphs must have, with the equal words around it
BESIDE = 2  # paragraphs on each side of a run that are searched for equal words
BAND_ROWS = 2
RECALL = 0.99  # share of pairs at the similarity limit that must meet in a band
BANDS = ceil(log(1 - RECALL) / log(1 - SIMILARITY ** BAND_ROWS))
PART_ROWS = 5000  # paragraphs of one band that are compared in one place
FILTER_BITS = 1 << 27

MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
PRIME = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r")).astype(np.int8)
STOP = np.isin(np.arange(256), list(b".!?"))


class Paragraphs(NamedTuple):
    """Paragraphs of one text: byte offsets, first word, word count and a hash of the lower-cased text."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    words: np.ndarray
    content: np.ndarray


class Words(NamedTuple):
    """Words of one text: byte offsets and hashes."""

    start: np.ndarray
    end: np.ndarray
    hashed: np.ndarray


def chosen_ends(hashed: np.ndarray, natural: np.ndarray) -> np.ndarray:
    """Words that end a paragraph by their own hash, away from the ``natural`` ends.

    The hash of such a word and the next is the smallest among its neighbours, so
    two of them are at least ``SHINGLE_WORDS`` apart.
    """
    pair = hashed[:-1] * PRIME + hashed[1:]
    pair ^= pair >> np.uint64(29)
    least = np.ones(len(pair), bool)
    for n in range(1, SHINGLE_WORDS):
        smaller = pair[:-n] < pair[n:]
        least[:-n] &= smaller
        least[n:] &= pair[n:] < pair[:-n]
    found = np.flatnonzero(least)
    edges = np.concatenate([[-1], natural, [len(hashed) - 1]])
    after = np.searchsorted(edges, found)
    return found[(edges[after] - found >= LONG_SENTENCE) & (found - edges[after - 1] >= LONG_SENTENCE)]


def paragraphs(text: bytes) -> tuple[Paragraphs, Words]:
    """Paragraphs and words of a lower-cased UTF-8 text; every word is in a paragraph.

    Only the last paragraph can have fewer than ``SHINGLE_WORDS`` words.
    """
    codes = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[codes], prepend=1, append=1))
    starts, ends = edges[0::2], edges[1::2]
    words = Words(starts, ends, np.fromiter(map(xxhash.xxh64_intdigest, text.split()), np.uint64, len(starts)))
    if len(starts) < LONG_SENTENCE:
        return Paragraphs(*(np.zeros(0, np.int64) for _ in range(4)), np.zeros(0, np.uint64)), words
    line = np.zeros(len(starts) + 1, bool)
    line[np.searchsorted(starts, np.flatnonzero(codes == 10))] = True  # a line begins at this word
    line = line[1:]
    line[-1] = True
    sentence = np.flatnonzero(STOP[codes[ends - 1]] | line)
    ending = line[sentence] | (np.diff(sentence, prepend=-1) >= LONG_SENTENCE)
    natural = sentence[ending]
    natural = natural[np.diff(natural, prepend=-1) >= LONG_SENTENCE]
    last = np.union1d(np.append(natural, len(starts) - 1), chosen_ends(words.hashed, natural))
    first = np.concatenate([[0], last[:-1] + 1])
    start, end = starts[first], ends[last]
    content = np.array([xxhash.xxh64_intdigest(text[s:e]) for s, e in zip(start.tolist(), end.tolist())], np.uint64)
    return Paragraphs(start, end, first, last - first + 1, content), words


def compared(found: Paragraphs) -> Paragraphs:
    """``found`` without a last paragraph that is too short for a shingle."""
    return Paragraphs(*(c[found.words >= SHINGLE_WORDS] for c in found))


def shingles(hashed: np.ndarray, found: Paragraphs) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word shingles of all paragraphs, end to end, and where each paragraph's begin."""
    rolled = hashed[:len(hashed) - SHINGLE_WORDS + 1]
    for n in range(1, SHINGLE_WORDS):
        rolled = rolled * PRIME + hashed[n:len(hashed) - SHINGLE_WORDS + 1 + n]
    counts = found.words - SHINGLE_WORDS + 1
    begin = np.cumsum(counts) - counts
    mixed = rolled[np.arange(counts.sum()) + np.repeat(found.first - begin, counts)]
    return (mixed ^ (mixed >> np.uint64(31))) * PRIME, begin


def band_keys(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One row per paragraph with a key per band, made of the smallest hashes under its permutations."""
    least = [np.minimum.reduceat(hashes * m, begin) for m in MULTIPLIERS]
    keys = []
    for band in range(BANDS):
        key = np.full(len(begin), band + 1, np.uint64)
        for row in least[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
            key = (key ^ (row >> np.uint64(7))) * PRIME + row
        keys.append(key)
    return np.stack(keys, axis=1)


def bands(docs: DataFrame) -> DataFrame:
    """``band``, ``content`` and ``n``: the keys of every paragraph; copies within a batch are counted, not repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, keys = [np.zeros(0, np.uint64)], [np.zeros((0, BANDS), np.uint64)]
            for value in batch.column("text"):
                found, words = paragraphs((value.as_py() or b"").lower())
                found = compared(found)
                if len(found.start):
                    contents.append(found.content)
                    keys.append(band_keys(*shingles(words.hashed, found)))
            content, at, n = np.unique(np.concatenate(contents), return_index=True, return_counts=True)
            columns = np.concatenate(keys)[at].ravel(), np.repeat(content, BANDS), np.repeat(n, BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=["band", "content", "n"])

    return docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "band long, content long, n long")


def content_filter(contents: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bit of every content set; other contents rarely hit a set bit."""
    bit = F.pmod("content", F.lit(FILTER_BITS)) + 1  # bitmap functions number bits and buckets from 1
    rows = contents.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        bitmap[(row["bucket"] - 1) * 4096:row["bucket"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def passes(bitmap: np.ndarray, content: np.ndarray) -> np.ndarray:
    bit = np.mod(content.view(np.int64), FILTER_BITS)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def repeated(docs: DataFrame, any_repeat: Callable[[], np.ndarray], near: Callable[[], np.ndarray]) -> DataFrame:
    """Paragraphs that may repeat, and those beside them, with their place in the document.

    ``content`` is NULL for paragraphs that do not repeat, ``hashes`` are the
    shingles where near ones may exist, and ``piece`` is the lower-cased text up to
    the next paragraph.
    """
    kinds = [("doc_id", pa.int64()), ("at", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("words", pa.int32()),
             ("content", pa.int64()), ("hashes", pa.list_(pa.int64())), ("piece", pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, close = any_repeat(), near()
        for batch in batches:
            rows, told = [], set()
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = (value.as_py() or b"").lower()
                found, words = paragraphs(text)
                hit = passes(every, found.content) & (found.words >= SHINGLE_WORDS)
                if not hit.any():
                    continue
                wanted = {int(c) for c in found.content[hit][passes(close, found.content[hit])]} - told
                hashes, begin = shingles(words.hashed, compared(found)) if wanted else (None, None)
                before = np.cumsum(np.concatenate([[0], np.frombuffer(text, np.int8) >= -64]))  # characters before a byte
                stop = np.append(found.start[1:], len(text))
                near_hit = np.convolve(hit, np.ones(2 * BESIDE + 1, int))[BESIDE:BESIDE + len(hit)] > 0
                for n in np.flatnonzero(near_hit).tolist():
                    content = int(found.content[n])
                    own = None
                    if hit[n] and content in wanted and content not in told:
                        told.add(content)
                        own = np.unique(hashes[begin[n]:begin[n] + found.words[n] - SHINGLE_WORDS + 1]).view(np.int64)
                    rows.append((doc_id, n, before[found.start[n]], before[found.end[n]], found.words[n],
                                 content - (content >> 63 << 64) if hit[n] else None, own, text[found.start[n]:stop[n]]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), kinds)], names=[n for n, _ in kinds])

    schema = "doc_id long, at int, start long, end long, words int, content long, hashes array<long>, piece binary"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def similar(contents: list[int], sets: list[set[int]], limit: float = SIMILARITY) -> Iterator[tuple[int, int]]:
    """Links that join all paragraphs connected by an exact Jaccard similarity of ``limit`` or more.

    Similar paragraphs share one of their rarest shingles, if each counts as many
    as it may lack and one more; an index of those finds the pairs to compare, so
    paragraphs that only have a common template are not compared.  Paragraphs
    that are reached leave the index, so a large group of near copies costs
    about one comparison each.
    """
    held = Counter(chain.from_iterable(sets))
    rarest = [sorted(s, key=lambda h: (held[h], h))[:len(s) - ceil(limit * len(s) - 1e-9) + 1] for s in sets]
    holders = defaultdict(set)
    for n, hashes in enumerate(rarest):
        for h in hashes:
            holders[h].add(n)
    left = set(range(len(sets)))
    while left:
        reached = [left.pop()]
        while reached:
            one, near = reached.pop(), set()
            for h in rarest[one]:
                holders[h] &= left
                near |= holders[h]
            for other in near:
                shared = len(sets[one] & sets[other])
                if shared >= limit * (len(sets[one]) + len(sets[other]) - shared):
                    yield contents[one], contents[other]
                    reached.append(other)
                    left.remove(other)


def verified_links(meeting: DataFrame, hashes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between similar contents that meet in a band.

    A band with many paragraphs is cut into parts, and each pair of parts is
    compared on its own, so that no group has to fit in one place.
    """
    parts = F.ceil(F.col("size") / PART_ROWS).cast("int")
    own = F.pmod(F.xxhash64("content"), F.col("parts")).cast("int")
    dealt = (meeting.withColumn("parts", parts).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("content", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("place")))
    places = max(dealt.count() // 20_000, 1)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        place, content = table["place"].to_numpy(), table["content"].to_pylist()
        bounds = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
        found = set()
        for begin, end in zip(bounds, bounds[1:]):
            if end - begin > 1:
                sets = [set(h) for h in table["hashes"][begin:end].to_pylist()]
                found.update(similar(content[begin:end], sets))
        a, b = zip(*sorted(found)) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    told = dealt.join(hashes, "content").withColumn("task", F.pmod("place", F.lit(places)))
    return told.groupBy("task").applyInArrow(run, "a long, b long")


def equal_words(one: bytes, other: bytes, side: int) -> tuple[int, list[int]]:
    """Number of equal words at the start (``side`` 1) or the end (-1) of two texts, and the character of each up to which they go."""
    count = 0
    for a, b in zip(one.split()[::side], other.split()[::side]):
        if a != b:
            break
        count += 1
    reach = []
    for text in (one, other) if count else ():
        if side > 0:
            rest = text.split(None, count)[count:]
            part = text[:len(text) - len(rest[0])] if rest else text
            part = part.rstrip()
        else:
            kept = text.rstrip().rsplit(None, count)
            part = text[:text.index(kept[1], len(kept[0]))] if len(kept) > count else b""
        reach.append(len(part.decode("utf-8", "replace")))
    return count, reach


def equal_words_beside(ends: DataFrame, found: DataFrame) -> DataFrame:
    """How far the words beside a run equal those beside the first place of its outermost paragraph.

    ``ends`` holds ``doc_id``, ``at``, ``side`` (-1 before, 1 after) and ``first``.
    The result has ``doc_id``, ``at``, ``side``, ``more`` (words) and ``reach``, the
    character up to which they go, for both documents.
    """
    key = ["doc_id", "at", "side"]
    pairs = ends.where(F.struct("doc_id", "at") != F.col("first"))
    places = pairs.select(*key).union(pairs.select("first.doc_id", "first.at", "side")).distinct()
    steps = places.withColumn("next", F.explode(F.transform(F.sequence(F.lit(1), F.lit(BESIDE)), lambda n: (F.col("at") + F.col("side") * n).cast("int"))))
    around = found.select("doc_id", F.col("at").alias("next"), "start", "piece")
    texts = (steps.join(around, ["doc_id", "next"]).groupBy(*key)
             .agg(F.sort_array(F.collect_set(F.struct("next", "start", "piece"))).alias("parts"))
             .select(*key, F.col("parts")[0]["start"].alias("start"), F.col("parts.piece").alias("pieces")))
    other = texts.select(F.struct("doc_id", "at").alias("first"), "side", F.col("start").alias("first_start"), F.col("pieces").alias("first_pieces"))
    both = pairs.join(texts, key).join(other, ["first", "side"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, at, first_id, first_at, side, start, first_start, pieces, first_pieces in zip(*(c.to_pylist() for c in batch.columns)):
                more, reach = equal_words(b"".join(pieces), b"".join(first_pieces), side)
                if more:
                    rows.append((doc_id, at, side, more, start + reach[0]))
                    rows.append((first_id, first_at, side, more, first_start + reach[1]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[*key, "more", "reach"])

    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
    columns = ["doc_id", "at", "first.doc_id", "first.at", "side", "start", "first_start", "pieces", "first_pieces"]
    sides = both.select(*(F.col(c).alias(f"c{n}") for n, c in enumerate(columns))).mapInArrow(run, "doc_id long, at int, side int, more int, reach long")
    return sides.groupBy(*key).agg(F.max(F.struct("more", "reach")).alias("most")).select(*key, "most.more", "most.reach")


def repeated_passages(docs: DataFrame, folder: str, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Paragraphs of ``docs`` in passages that other documents have as well.

    ``doc_id``, ``start`` and ``end`` (characters of the text), ``words``,
    ``passage_id`` (equal for similar paragraphs), ``first_doc_id`` and ``kept``,
    true for the one paragraph of each ``passage_id`` that stays: the first of
    the smallest id.  Rows that share an id count as one document; rows without
    an id and NULL or empty texts have no passages.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    together = Window.partitionBy("band")
    met = (bands(docs).withColumn("total", F.sum("n").over(together)).where("total > 1")
           .withColumn("close", F.min("content").over(together) != F.max("content").over(together)))
    met = materialize(met.select("band", "content", "close"), f"{folder}/bands")
    close = met.where("close").select("band", "content").distinct()
    context = docs.sparkSession.sparkContext
    every, near = (context.broadcast(content_filter(c)) for c in (met, close))
    found = materialize(repeated(docs, lambda: every.value, lambda: near.value), f"{folder}/paragraphs")

    hashes = found.where("hashes is not null").groupBy("content").agg(F.first("hashes").alias("hashes"))
    meeting = materialize(close.withColumn("size", F.count("*").over(together)), f"{folder}/meeting")
    component = connected_components(verified_links(meeting, hashes), f"{folder}/components")

    hits = found.where("content is not null").select("doc_id", "at", "start", "end", "words", "content")
    named = (hits.join(component.withColumnRenamed("vertex", "content"), "content", "left")
             .withColumn("passage_id", F.coalesce("component", "content")).drop("component", "content"))
    place = F.struct("doc_id", "at")
    shared = (named.groupBy("passage_id").agg(F.min(place).alias("first"), F.max("doc_id").alias("last_doc_id"))
              .where("first.doc_id != last_doc_id").drop("last_doc_id"))
    order = Window.partitionBy("doc_id").orderBy("at")
    run = Window.partitionBy("doc_id", "run")
    runs = (named.join(shared, "passage_id").withColumn("run", F.col("at") - F.dense_rank().over(order))
            .withColumn("opens", F.col("at") == F.min("at").over(run)).withColumn("closes", F.col("at") == F.max("at").over(run)))
    runs = materialize(runs, f"{folder}/runs")
    sides = F.array_compact(F.array(F.when(F.col("opens"), -1), F.when(F.col("closes"), 1)))
    beside = materialize(equal_words_beside(runs.select("doc_id", "at", "first", F.explode(sides).alias("side")), found), f"{folder}/beside")
    for side, edge, bound in ((-1, "opens", "start"), (1, "closes", "end")):
        more = beside.where(F.col("side") == side).select("doc_id", "at", "more", "reach")
        runs = (runs.join(more, ["doc_id", "at"], "left")
                .withColumn(bound, F.when(F.col(edge), F.coalesce("reach", bound)).otherwise(F.col(bound)).cast("long"))
                .withColumn("words", F.col("words") + F.when(F.col(edge), F.coalesce("more", F.lit(0))).otherwise(0)).drop("more", "reach"))
    return (runs.withColumn("run_words", F.sum("words").over(run)).where(F.col("run_words") >= passage_words)
            .select("doc_id", "start", "end", "words", "passage_id", F.col("first.doc_id").alias("first_doc_id"), (place == F.col("first")).alias("kept")))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with its columns, without the paragraphs that ``passages`` does not keep.

    White space around a cut stays.  Documents of which nothing is left are
    dropped; all others remain, unchanged ones as they were.
    """
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    cut = passages.where("not kept").withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0)))  # cuts may overlap
    cut = cut.select("doc_id", F.greatest("start", "done").alias("start"), F.greatest("end", "done").alias("end"))
    cuts = cut.groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_cuts"))
    ends = F.concat(F.transform("_cuts", lambda c: c["start"]), F.array(F.length("text").cast("long")))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("_cuts", lambda c: c["end"]))
    pieces = F.zip_with(starts, ends, lambda s, e: F.substring(F.col("text"), (s + 1).cast("int"), (e - s).cast("int")))
    left = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    joined = docs.join(cuts, docs["doc_id"] == cuts["_id"], "left").withColumn("text", left)
    return joined.where(F.col("_cuts").isNull() | F.col("text").rlike(r"\S")).select(*docs.columns)


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeated passage of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages(docs, scratch_dir(spark, "passages"))
