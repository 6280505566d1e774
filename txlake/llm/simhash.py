"""SimHash near-duplicates: fingerprints of word shingles, compared exactly in tiles.

Fingerprints are grouped by their number of set bits, as two that differ in few
bits have nearly the same number.  Groups within the radius meet in one task,
which sorts them by the set bits of each quarter, cuts them into tiles, skips
tile pairs whose counts differ too much and compares the others with exclusive
or and a bit count.  A task returns a forest of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm.components import connected_components
from txlake.session import materialize, read_table, scratch_dir

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
PART_ROWS = 400_000
TILE = 512


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if more than half of the shingle hashes have it; 0 for a text without words."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.append(spaces, len(joined))[shingle_words - 1:]
    if not len(ends):
        ends = np.array([len(joined)])
    set_bits, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), 1 << 16):
        spans = zip(starts[at:at + (1 << 16)].tolist(), ends[at:at + (1 << 16)].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(set_bits * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed number) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made.view(np.int64))], names=["doc_id", "bits"])

    columns = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    return docs.select(*columns).mapInArrow(run, "doc_id long, bits long")


def tiles(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort order, tile starts, and the least and greatest set bits per quarter in each tile."""
    quarters = np.bitwise_count(prints.view("<u2").reshape(-1, 4))
    order = np.lexsort(quarters.T)
    starts = np.arange(0, len(prints), TILE)
    return order, starts, np.minimum.reduceat(quarters[order], starts).astype(int), np.maximum.reduceat(quarters[order], starts).astype(int)


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of linked vertices; every vertex then points at the smallest of its tree."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(shorter := roots[roots], roots):
            roots = shorter


def link(left: np.ndarray, right: np.ndarray | None, radius: int) -> np.ndarray:
    """For every fingerprint of ``left``, then of ``right``, the first one of its tree of links.

    Links join the two sides, or the fingerprints of ``left`` where ``right`` is None.
    """
    one, other = tiles(left), tiles(left if right is None else right)
    a_prints, b_prints = left[one[0]], (left if right is None else right)[other[0]]
    shift = 0 if right is None else len(left)
    roots = np.arange(len(left) + (0 if right is None else len(right)))
    for n, start in enumerate(one[1]):
        gap = np.maximum(other[2] - one[3][n], one[2][n] - other[3]).clip(0).sum(axis=1)
        for m in np.flatnonzero(gap <= radius):
            if right is None and m < n:
                continue
            to = other[1][m]
            near = np.bitwise_count(a_prints[start:start + TILE, None] ^ b_prints[None, to:to + TILE]) <= radius
            a, b = np.nonzero(near)
            if len(a):
                roots = merge(roots, one[0][start + a], shift + other[0][to + b])
    return roots


def links(prints: DataFrame, radius: int = RADIUS, part_rows: int = PART_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between ids of ``prints`` (``id``, ``bits``, each fingerprint once) that join all near ones.

    Fingerprints with equally many set bits form a group, cut into parts of
    about ``part_rows``.  Each pair of parts whose groups lie within ``radius``
    is one task's work, so memory is bounded and no group meets in one place.
    """
    grouped = prints.withColumn("ones", F.bit_count("bits"))
    sizes = {r["ones"]: r["count"] for r in grouped.groupBy("ones").count().collect()}
    if not sizes:
        return prints.select(F.col("id").alias("a"), F.col("id").alias("b"))
    parts = [(ones, p) for ones, n in sorted(sizes.items()) for p in range(-(-n // part_rows))]
    pairs = [(n, *side) for n, (x, y) in enumerate((x, y) for x in parts for y in parts if x <= y and y[0] - x[0] <= radius)
             for side in ({(0, *x), (1, *y)} if x != y else {(0, *x)})]
    counts = F.create_map(*(F.lit(v) for ones, n in sizes.items() for v in (ones, -(-n // part_rows))))
    dealt = grouped.withColumn("part", F.pmod(F.xxhash64("bits"), counts[F.col("ones")].cast("long")).cast("int"))
    meeting = prints.sparkSession.createDataFrame(pairs, "pair int, side int, ones int, part int")

    def run(table: pa.Table) -> pa.Table:
        ids, side = table["id"].to_numpy(), table["side"].to_numpy()
        prints = table["bits"].to_numpy().view(np.uint64)
        order = np.argsort(side, kind="stable")
        cut = int((side == 0).sum())
        left, right = prints[order[:cut]], prints[order[cut:]]
        alone = not len(right)
        roots = link(left, None if alone else right, radius)
        joined = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": ids[order[joined]], "b": ids[order[roots[joined]]]})

    met = dealt.join(F.broadcast(meeting), ["ones", "part"]).select("pair", "side", "id", "bits")
    return met.groupBy("pair").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest id reachable over fingerprints within ``radius``.

    Equal fingerprints are compared once.  Texts without words have fingerprint
    0 and are linked like any other.  Rows that share an id count as one
    document; a row without an id has a fingerprint but no component.
    """
    made = materialize(fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    known = made.where("doc_id is not null")
    once = materialize(known.groupBy("bits").agg(F.min("doc_id").alias("id")), f"{folder}/distinct")
    component = connected_components(links(once, radius), f"{folder}/components")
    named = once.join(component, once["id"] == component["vertex"], "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return known.join(named, "bits").select("doc_id", "bits", "component_id").union(
        made.where("doc_id is null").select("doc_id", "bits", F.lit(None).cast("long")))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = near_duplicates(docs, scratch_dir(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
