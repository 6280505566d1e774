"""Token counts, token alignment and ranked search against brute force on small invented rows."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txlake.llm import alignment, packing, search, token_counts
from txlake.session import scratch_dir

FOLDER = os.environ["TOKENIZER_DIR"]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, steps string, row long, term string"
PARTS = [" ", "  ", "     ", "\n", "\t", "a", "the", "in", "er", "tion", "Zürich", "é", "漢", "😀", "0", "12", "<s>", "<|endoftext|>", "<0x0A>", "\0", " ", "."]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(80)]
    return made + [made[0], made[0], None, "", " ", "word " * 3000, "x" * 3000, " " * 3000, "a ▁ b"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(n, t, "s", None, "t") for n, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")


def test_every_prefix_has_the_count_that_the_vocabulary_gives_it(docs, texts, pieces):
    for row in token_counts.prefix_counts(docs).collect():
        text = texts[row["doc_id"]] or ""
        counts = np.frombuffer(row["steps"], np.int8).cumsum(dtype=np.int64).tolist()
        assert (row["n_bytes"], row["n_tokens"], len(counts)) == (len(text.encode()), len(pieces.encode(text)), len(text))
        for size in range(1, min(len(text), 400) + 1):
            assert counts[size - 1] == len(pieces.encode(text[:size])), text[:size]


def test_budgets_are_answered_from_the_stored_steps(docs, texts, pieces):
    table = token_counts.prefix_counts(docs)
    answers = table.select("doc_id", token_counts.tokens_before(F.col("steps"), 20).alias("n"), token_counts.longest_prefix(F.col("steps"), 7).alias("size"))
    for doc_id, n, size in answers.collect():
        text = (texts[doc_id] or "")[:500]
        assert n == len(pieces.encode(text[:20]))
        assert size == max(k for k in range(len(text) + 1) if len(pieces.encode(text[:k])) <= 7)


def test_long_white_space_gives_the_ids_of_the_library():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    for text in (" " * 1_000_000, "\n" * 1_000_000 + "x", "a" + " \t\n" * 300_000 + "b <|endoftext|>"):
        assert packing.encode(text, definition).tolist() == library.encode(text, add_special_tokens=False).ids


def spelled_alignment(text, first, second):
    """Groups as text and links of one document, from the definitions."""
    alphabet = packing.printable_bytes()
    a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
    a_bytes = [bytes(alphabet[c] for c in first.id_to_token(n)) for n in a]
    b_bytes = [bytes([int(second.id_to_piece(n)[1:-1], 16)]) if second.is_byte(n) else second.id_to_piece(n).replace("▁", " ").encode() for n in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + (text or "")).encode():
        return 0, 0, [], []
    owner = {side: [n for n, token in enumerate(tokens) for _ in token] for side, tokens in (("a", a_bytes), ("b", b_bytes))}
    links = sorted(set(zip(owner["a"], owner["b"])))
    groups, a_from, b_from = [], 0, 0
    for at in range(len(owner["a"])):
        if at + 1 == len(owner["a"]) or (owner["a"][at] != owner["a"][at + 1] and owner["b"][at] != owner["b"][at + 1]):
            a_to, b_to = owner["a"][at] + 1, owner["b"][at] + 1
            groups.append(",".join(map(str, a[a_from:a_to])) + "|" + ",".join(map(str, b[b_from:b_to])))
            a_from, b_from = a_to, b_to
    return len(a), len(b), groups, [(a[x], b[y]) for x, y in links]


@pytest.mark.parametrize("share", [alignment.COMMON_SHARE, 50])
def test_alignment_matches_the_definitions(spark, docs, texts, pieces, share, monkeypatch):
    monkeypatch.setattr(alignment, "COMMON_SHARE", share)
    monkeypatch.setattr(alignment, "CHUNK", 2000)
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    docs.write.parquet(f"{(folder := scratch_dir(spark, 'aligned'))}/documents.parquet")
    expected = [spelled_alignment(text, library, pieces) for text in texts]
    counts = collections.Counter(link for one in expected for link in one[3])
    greatest = collections.defaultdict(int)
    for (_, b), n in counts.items():
        greatest[b] = max(greatest[b], n)
    found = {row[0]: tuple(row)[1:] for row in alignment.token_alignment(spark, folder).collect()}
    assert len(found) == len(texts)
    for doc_id, (n_a, n_b, groups, links) in enumerate(expected):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert found[doc_id] == (n_a, n_b, len(groups), len(links), sum(counts[x] == greatest[x[1]] for x in links), sum(counts[x] for x in links), digest)


def ranking(docs, queries, places):
    """The best documents of each query, every document scored for every term."""
    split = lambda text: TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    held = {doc_id: collections.Counter(split(text)) for doc_id, text in docs if split(text)}
    n_docs, n_terms = len(held), sum(sum(c.values()) for c in held.values())
    holding = collections.Counter(term for c in held.values() for term in c)
    asked = collections.defaultdict(set)
    for item_id, text in queries:
        asked[item_id] |= set(split(text))
    rows = set()
    for item_id, words in asked.items():
        scored = []
        for doc_id, counts in held.items():
            m = 50 + 50 * counts.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in words if counts[t])
            if score:
                scored.append((-score, doc_id))
        rows |= {(item_id, n, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scored)[:places], 1)}
    return rows


def test_search_ranks_like_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(search, "STRETCH", 64)
    monkeypatch.setattr(search, "BLOCK", 8)
    monkeypatch.setattr(search, "SHARD_TERMS", 9000)
    monkeypatch.setattr(search, "QUERIES", 4)
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeé0", k=rng.randint(1, 3))) for _ in range(400)]
    text = lambda n: " ".join(words[min(int(rng.paretovariate(0.6)), 400) - 1] for _ in range(n))
    rows = [(n, text(rng.choice([3, 10, 40, 300])).title()) for n in range(1500)]
    rows += [(2000 + n, rows[5][1]) for n in range(60)] + [(3000, None), (3001, ""), (3002, "?! \t"), (3003, "b " * 70_000)]
    queries = [(n, text(rng.randint(1, 30))) for n in range(10)] + [(3, text(5)), (20, None), (21, ""), (22, "unknownterm"), (23, rows[5][1]), (None, "ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("term", F.lit("x")).repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    folder = scratch_dir(spark, "search")
    found = search.search(search.build_index(docs, folder), asked, folder, places=20)
    assert {tuple(row) for row in found.collect()} == ranking(rows, queries, 20)


def test_empty_tables_give_no_rows(spark, docs, tmp_path):
    nothing = docs.limit(0)
    assert token_counts.prefix_counts(nothing).count() == 0
    nothing.write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.token_alignment(spark, str(tmp_path)).count() == 0
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    for asked, searched in ((queries, nothing), (queries.limit(0), docs)):
        folder = scratch_dir(spark, "search")
        assert search.search(search.build_index(searched, folder), asked, folder).count() == 0
