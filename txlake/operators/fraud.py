"""Fraud detectors over event time: mirror transfers (a band self-join) and velocity windows.

Both avoid comparing all rows of a busy party with each other.  Mirror pairs
join on the swapped parties, the amount and a time bucket as wide as the
tolerance, probing the neighbouring buckets, so each probe meets only rows
that can match.  Velocity counts subtract running counts within a sender *and*
a coarse time bucket, in linear time; rows from the start of the next bucket are copied in as
look-ahead rows, so a window never crosses a partition and a sender holding a
large share of all rows is spread over many tasks while counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def mirror_base(rows: DataFrame, tolerance_s: int = 60, id_col: str = "transaction_id",
                sender: str = "sender_msisdn", receiver: str = "receiver_msisdn",
                amount: str = "amount", ts: str = "initiated_at") -> DataFrame:
    """Rows that can take part in a mirror pair, with microsecond time and a tolerance-wide bucket."""
    width = tolerance_s * MICROS
    return (rows.where(F.col(id_col).isNotNull() & F.col(sender).isNotNull() & F.col(receiver).isNotNull()
                       & F.col(amount).isNotNull() & F.col(ts).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(sender).alias("snd"), F.col(receiver).alias("rcv"),
                    F.col(amount).alias("amt"), F.unix_micros(F.col(ts)).alias("us"))
            .withColumn("bucket", F.floor(F.col("us") / F.lit(width))))


def mirror_matches(left: DataFrame, right: DataFrame, tolerance_s: int = 60, ordered: bool = True) -> DataFrame:
    """Join two :func:`mirror_base` frames on swapped parties, equal amount and time within the tolerance.

    Each left row probes its own and the two neighbouring buckets.  With
    ``ordered`` only pairs with ``left.id < right.id`` are kept, otherwise any
    pair of different ids.  Right-side columns come out prefixed with ``r_``.
    """
    width = tolerance_s * MICROS
    a = left.withColumn("probe", F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)))
    b = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    cond = ((a["probe"] == b["r_bucket"]) & (a["snd"] == b["r_rcv"]) & (a["rcv"] == b["r_snd"])
            & (a["amt"] == b["r_amt"]) & (F.abs(a["us"] - b["r_us"]) <= F.lit(width)))
    cond = cond & ((a["id"] < b["r_id"]) if ordered else (a["id"] != b["r_id"]))
    return a.join(b, cond, "inner").drop("probe")


def oriented_pairs(matches: DataFrame, amount: str = "amount") -> DataFrame:
    """Mirror matches as pairs ordered by id: ``transaction_id_a < transaction_id_b``."""
    left_first = F.col("id") < F.col("r_id")
    return matches.select(
        F.when(left_first, F.col("id")).otherwise(F.col("r_id")).alias("transaction_id_a"),
        F.when(left_first, F.col("r_id")).otherwise(F.col("id")).alias("transaction_id_b"),
        F.when(left_first, F.col("snd")).otherwise(F.col("r_snd")).alias("sender_msisdn_a"),
        F.when(left_first, F.col("rcv")).otherwise(F.col("r_rcv")).alias("receiver_msisdn_a"),
        F.col("amt").alias(amount),
        (F.abs(F.col("r_us") - F.col("us")) / F.lit(float(MICROS))).alias("delta_seconds"))


def mirror_pairs(rows: DataFrame, tolerance_s: int = 60, **cols) -> DataFrame:
    """Unordered pairs of rows where each party sends the other the same amount within the tolerance.

    ``rows`` must already carry a numeric ``amount`` and a timestamp
    ``initiated_at``.  Rows with a NULL id, party, amount or time never match,
    and the two ids must differ.  Each pair is emitted once, oriented so that
    ``transaction_id_a < transaction_id_b``; repeated raw rows give repeated pairs.
    """
    base = mirror_base(rows, tolerance_s, **cols)
    return oriented_pairs(mirror_matches(base, base, tolerance_s, ordered=True))


def _timed(rows: DataFrame, key: str, ts: str, window_s: int, bucket_s: int) -> DataFrame:
    """Rows with a key and a time, with their microseconds and coarse time bucket."""
    if bucket_s <= window_s:
        raise ValueError("bucket_s must be larger than window_s")
    return (rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .withColumn("_txl_us", F.unix_micros(F.col(ts)))
            .withColumn("_txl_b", F.floor(F.col("_txl_us") / F.lit(bucket_s * MICROS))))


def start_counts(rows: DataFrame, key: str, ts: str, window_s: int = 600, bucket_s: int = 21_600,
                 out: str = "window_count") -> DataFrame:
    """:func:`window_counts` once per ``key`` and distinct time, as ``key``, bucket ``_txl_b``, microseconds ``_txl_us`` and ``out``."""
    base = _timed(rows, key, ts, window_s, bucket_s)
    win, span = window_s * MICROS, bucket_s * MICROS
    group, at = [F.col(key), F.col("_txl_b")], F.col("_txl_us")
    ahead = base.where(at - F.col("_txl_b") * F.lit(span) <= F.lit(win)).withColumn("_txl_b", F.col("_txl_b") - 1)
    times = base.select(*group, at, F.lit(1).alias("_txl_own")).unionByName(ahead.select(*group, at, F.lit(0).alias("_txl_own")))
    times = times.groupBy(*group, at).agg(F.count(F.lit(1)).alias("_txl_n"), F.max("_txl_own").alias("_txl_own"))
    # Rows up to the window's end less rows before its start, both read off one running count.
    starts = times.withColumn("_txl_at", at).withColumn("_txl_end", F.lit(False))
    ends = times.where("_txl_own = 1").withColumn("_txl_at", at + F.lit(win)).withColumn("_txl_n", F.lit(0)).withColumn("_txl_end", F.lit(True))
    running = F.sum("_txl_n").over(Window.partitionBy(*group).orderBy("_txl_at").rangeBetween(Window.unboundedPreceding, 0))
    share = F.when(F.col("_txl_end"), F.col("_txl_run")).otherwise(F.col("_txl_n") - F.col("_txl_run"))
    counts = (starts.unionByName(ends).withColumn("_txl_run", running)
              .groupBy(*group, at).agg(F.sum(share).alias(out), F.max("_txl_own").alias("_txl_own")).where("_txl_own = 1"))
    return counts.drop("_txl_own")


def window_counts(rows: DataFrame, key: str, ts: str, window_s: int = 600, bucket_s: int = 21_600,
                  out: str = "window_count") -> DataFrame:
    """For each row, the rows of the same ``key`` with time in ``[t, t + window]`` (both ends, microseconds).

    Rows with a NULL key or time are dropped.  ``bucket_s`` must exceed
    ``window_s``; it only changes how the work is split, never the counts.
    """
    counts = start_counts(rows, key, ts, window_s, bucket_s, out)
    return _timed(rows, key, ts, window_s, bucket_s).join(counts, [key, "_txl_b", "_txl_us"]).select(*rows.columns, out)


def burst_members(counts: DataFrame, key: str, ts: str, threshold: int, window_s: int = 600, bucket_s: int = 21_600,
                  count_col: str = "window_count") -> DataFrame:
    """Rows of :func:`window_counts` inside a window that holds ``threshold`` rows or more.

    A row belongs to such a window if the latest window start up to its time is
    at most ``window_s`` old.  Starts near a bucket's end are copied into the next.
    """
    win, span = F.lit(window_s * MICROS), F.lit(bucket_s * MICROS)
    at, bucket = F.col("_txl_us"), F.col("_txl_b")
    base = counts.withColumn("_txl_us", F.unix_micros(F.col(ts))).withColumns({
        "_txl_b": F.floor(at / span), "_txl_start": F.when(F.col(count_col) >= threshold, at), "_txl_own": F.lit(True)})
    carried = (base.where(F.col("_txl_start") + win >= (bucket + 1) * span)
               .withColumns({"_txl_b": bucket + 1, "_txl_own": F.lit(False)}))
    so_far = Window.partitionBy(key, "_txl_b").orderBy("_txl_us").rangeBetween(Window.unboundedPreceding, 0)
    latest = base.unionByName(carried).withColumn("_txl_latest", F.max("_txl_start").over(so_far))
    return latest.where(F.col("_txl_own") & (F.col("_txl_latest") + win >= at)).select(*counts.columns)


def peaks(counts: DataFrame, key: str, count_col: str = "window_count", out: str = "peak") -> DataFrame:
    """Greatest window count per key; 0 when the key has fewer than two timed rows."""
    return (counts.groupBy(key)
            .agg(F.max(count_col).alias("_txl_max"), F.count(F.lit(1)).alias("_txl_rows"))
            .select(key, F.when(F.col("_txl_rows") >= 2, F.col("_txl_max")).otherwise(F.lit(0)).cast("bigint").alias(out)))
