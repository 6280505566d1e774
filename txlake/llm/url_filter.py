"""URL filter: host and path rules first, then a classifier for the URLs no rule covers.

The classifier is a logistic regression over hashed character n-grams of host
and path, fitted on a small labelled table of URLs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.session import read_table

BUCKETS = 1 << 16
BLOCK_FROM = 0.85  # the labelled table is balanced, real crawls are mostly wanted pages

# Host and path prefix of a rule, and its verdict.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

# Invented sites by topic: unwanted ones advertise gambling, adult content, drugs, fraud or tracking.
UNWANTED_SITES = (
    "casino-royal", "online-casino", "best-bets", "free-bets", "sports-betting", "poker-win", "slots-jackpot", "big-win-lottery",
    "adult-video", "adult-chat", "xxx-tube", "porn-hub", "sex-cams", "escort-girls", "nude-pics",
    "cheap-pills", "buy-viagra", "pills-online", "pharma-discount", "weight-loss-pills",
    "spam-mail", "link-farm", "seo-spam", "content-farm", "click-bait", "ads-server", "ad-track", "tracking-pixel", "popup-ads",
    "malware-drop", "phishing-login", "free-crack", "warez-download", "torrent-keygen", "crypto-doubler", "fast-loans", "payday-loan",
)
WANTED_SITES = (
    "city-library", "state-university", "daily-news", "weather-report", "cooking-recipes", "travel-journal", "history-museum",
    "open-science", "garden-club", "music-school", "python-docs", "health-ministry", "football-results", "train-timetable",
    "bird-watching", "math-lectures", "local-council", "book-reviews", "film-archive", "language-course", "chess-academy",
    "farmers-market", "art-gallery", "star-atlas", "river-trust", "hiking-trails", "patent-office", "court-records", "old-maps",
    "theatre", "weekly", "physics", "kitchen", "harbour", "mountain", "teacher", "thoughts",
)


def labelled_urls() -> list[tuple[str, int]]:
    """The default training table: every topic as a host and as a path, among the same other parts; 1 for unwanted."""
    hosts = ("https://{}.example.org/en/12", "http://www.{}.example.net/de/7.html", "https://m.{}.example.com/fr/345",
             "http://blog.{}.example.net/es/89/")
    paths = ("https://www.example.org/{}/12", "http://site.example.net/en/{}.html", "https://m.example.com/fr/{}/345", "http://blog.example.net/{}")
    rows = []
    for sites in (UNWANTED_SITES, WANTED_SITES):
        for site in sites:
            urls = [shape.format(site) for shape in hosts + paths] + [paths[0].format(site.replace("-", "/"))]
            rows += [(url, int(sites is UNWANTED_SITES)) for url in urls]
    return rows


def host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(site: Column, place: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest rule that fits the host or a parent domain and the start of the path, else NULL."""
    fits = []
    for text, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        domain, slash, start = text.partition("/")
        inside = (site == domain) | site.endswith(f".{domain}")
        fits.append(F.when(inside & place.startswith(slash + start), F.lit(text)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def ngrams(site: str, place: str) -> np.ndarray:
    """Hashed n-grams of three to five characters; those of host and path never meet."""
    found = {zlib.crc32(f"{part}{text[i:i + n]}".encode("utf-8", "replace")) % BUCKETS
             for part, text in (("h", f".{site}."), ("p", place)) for n in (3, 4, 5) for i in range(len(text) - n + 1)}
    return np.fromiter(sorted(found), np.int64, len(found))


def fit(examples: Sequence[tuple[str, str, int]]) -> np.ndarray:
    """Bucket weights and, last, the intercept, from rows of host, path and label (1: block)."""
    weights, speed = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-6)
    if not examples:
        return weights.astype(np.float32)
    rows = [np.append(ngrams(s, p), BUCKETS) for s, p, _ in examples]
    ids, doc = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    y = np.array([label for _, _, label in examples], np.float64)
    for _ in range(200):
        margin = np.bincount(doc, weights[ids], len(rows))
        error = (1 / (1 + np.exp(-margin)) - y) / len(y)
        slope = np.bincount(ids, error[doc], BUCKETS + 1) + 1e-4 * weights
        speed += slope ** 2
        weights -= 0.05 * slope / np.sqrt(speed)
    return weights.astype(np.float32)


def train(urls: DataFrame) -> np.ndarray:
    """Fit on a small table with columns ``url`` and ``blocked`` (0 or 1), which is read by the driver process."""
    rows = urls.where(F.col("blocked").isin(0, 1)).select(host(F.col("url")), path(F.col("url")), F.col("blocked").cast("int"))
    return fit(sorted(tuple(r) for r in rows.collect()))


def judge(pages: DataFrame, weights: np.ndarray, rules: Iterable[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every row of ``pages``.

    A NULL or malformed url has an empty host and path; the classifier judges
    it like any other url without a rule.
    """
    verdicts = dict(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, made = [], []
            for site, place, rule in zip(*(batch.column(c).to_pylist() for c in ("host", "path", "rule"))):
                margin = float(weights[ngrams(site, place)].sum() + weights[-1])
                scores.append(float(1 / (1 + np.exp(-np.clip(margin, -30, 30)))))
                made.append(verdicts[rule] if rule else "block" if scores[-1] >= BLOCK_FROM else "allow")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "verdict", "block_score"])

    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    parts = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), verdicts.items()))
    schema = parts.withColumn("verdict", F.lit("")).withColumn("block_score", F.lit(0.0)).schema
    return parts.mapInArrow(run, schema)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every page with the default rules and labelled table."""
    weights = train(spark.createDataFrame(labelled_urls(), "url string, blocked int"))
    return judge(read_table(spark, tables_dir, "pages"), weights)
