"""Corpus operators on small made-up rows, against plain-Python versions.

The rows include null, empty and long texts, repeated rows, null ids and extra columns
whose names clash with results.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martforge.llm.components import connected_components
from martforge.llm.decontamination import find_passages
from martforge.llm.licenses import scan_licenses
from martforge.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from martforge.llm.packing import best_fit_decreasing, default_rank_file, pack_documents
from martforge.llm.quality import score_quality, train_quality_model
from martforge.llm.repeated_passages import remove_repeated_passages
from martforge.llm.sharding import SlotMap, balanced_map, rebalanced_map, shard_documents
from martforge.llm.tables import Workspace
from martforge.llm.url_filter import judge_urls
from martforge.llm.vector_search import nearest_vectors

SCHEMA = "doc_id long, text string"


def sentence(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdeéß", k=r.randint(2, 7))) for _ in range(n)]


def shout(text: str) -> str:
    """A-Z only; other letters keep their case."""
    return "".join(c.upper() if c.isascii() else c for c in text)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = sentence(1, 120)
    edited = [*base[:60], "changed", *base[61:]]
    passage = sentence(2, 30)
    rows = [
        (1, " ".join(base)), (2, shout(" ".join(base))), (3, " ".join(edited)), (4, None), (5, ""), (6, " \n\t"),
        (7, "two words"), (8, "Two  words"), (9, " ".join(sentence(3, 50) + passage)), (10, " ".join(passage + sentence(4, 50))),
        (11, " ".join(passage + passage)), (12, "la " * 300), (13, " ".join(sentence(5, 30_000))), (None, "no id at all"),
    ]
    return rows


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (8, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 100) for i in range(100, 161)} | {(i, 7) for i in range(7, 40)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), Workspace(spark, "test")).count() == 0


def test_near_duplicates(spark, texts):
    documents = spark.createDataFrame(texts, SCHEMA).withColumn("kept", F.lit("clash"))
    rows = {r.doc_id: r for r in near_duplicate_groups(documents).collect()}
    assert {i: r.component_id for i, r in rows.items() if i != r.component_id} == {2: 1, 3: 1, 8: 7}
    assert [rows[i].n_shingles for i in (1, 4, 5, 6, 7, 12)] == [116, 0, 0, 0, 1, 1]
    left = drop_near_duplicates(documents)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == {i for i, _ in texts} - {2, 3, 8}
    assert near_duplicate_groups(documents.limit(0)).count() == 0


def test_near_duplicates_within_a_large_group(spark):
    """Copies made up from one text, each with other words replaced; many are similar enough to few others only."""
    r, n, words = np.random.default_rng(3), 1500, 200
    texts, whole = [], np.ones((n, words - 4), np.int64)
    for i in range(n):
        places = r.choice(words, r.integers(3, 10), replace=False)
        texts.append((i, " ".join(f"new{i}x{at}" if at in places else f"word{at}" for at in range(words))))
        for at in places:
            whole[i, max(0, at - 4) : at + 1] = 0
    both = whole @ whole.T
    linked = (100 * both >= 75 * (2 * (words - 4) - both)) | np.eye(n, dtype=bool)
    expected = np.arange(n)
    while (lower := np.where(linked, expected, n).min(axis=1)).tolist() != expected.tolist():
        expected = lower
    rows = near_duplicate_groups(spark.createDataFrame(texts, SCHEMA)).collect()
    found = np.array([r.component_id for r in sorted(rows)])
    assert (found >= expected).all(), "only similar documents are grouped"
    assert (found != expected).sum() <= 0.02 * n


def test_repeated_passages(spark, texts):
    rows = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(texts + [texts[8]], SCHEMA)).collect()}
    seen, removed = set(), {}
    for i, text in sorted((x for x in texts if x[0] is not None)):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for k in range(len(words) - 19):
            run = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if run in seen else set()
            seen.add(run)
        removed[i] = len(gone)
        assert (rows[i].text or "").split() == [w for k, w in enumerate(words) if k not in gone]
    assert {i: r.n_removed for i, r in rows.items() if i is not None} == removed and removed[10] == 30 and removed[12] == 299
    assert rows[None].text == "no id at all" and rows[4].text is None
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_licenses(spark):
    rows = [
        "Released under the MIT License.", "GNU Lesser General Public License, version 2.1 or any later version", None, "",
        "x CC-BY! y cc by-nc 4.0 Apache\nLicense", "a license of my own", "Éapache license",
    ]
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string").withColumn("labels", F.lit("clash"))
    found = [r for r in scan_licenses(documents).orderBy("doc_id").collect()]
    assert [r.labels for r in found] == [["mit"], ["lgpl-2.1-or-later"], [], [], ["apache", "cc-by", "cc-by-nc-4.0"], [], []]
    assert [(r.n_words, r.n_base, r.first_word, r.last_word) for r in found][4:] == [(11, 3, 1, 9), (5, 0, None, None), (2, 0, None, None)]
    assert all(0 <= r.score <= 1 and set(r.base_labels) <= set(r.labels) for r in found)


def test_packing(spark, texts):
    # Made-up texts that spell out the vocabulary's added token.
    texts = [*texts, (14, "one text  <|endoftext|>\n next<|endoftext|><|endoftext|>"), (15, "<|endoftext|"), (16, "<|endoftext|>")]
    rows = pack_documents(spark.createDataFrame(texts, SCHEMA).coalesce(1), default_rank_file()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in texts:
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in sorted(pieces[i], key=lambda r: r.start)])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:k]) for k in range(len(held))]
        assert sum(r.length for r in held) <= 1024
    assert best_fit_decreasing([6, 4, 3, 7, 10, 5, 5], 10) == [[4], [3, 2], [0, 1], [5, 6]]


def test_decontamination(spark, monkeypatch):
    item = sentence(8, 25)
    benchmark = [("q1", " ".join(item)), ("q2", "Short, ITEM"), ("q2", "Short, ITEM"), ("q3", None), ("q4", "...")]
    rows = [(1, "é, " + shout("; ".join(item[5:18])) + " end"), (2, "a short item!"), (3, None), (4, ""), (5, " ".join(item[:9])), (5, "short")]
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("items", F.lit("clash"))
    bench = spark.createDataFrame(benchmark, "item_id string, text string")
    for most in (200_000, 1):  # one pass, and a pass for each item
        monkeypatch.setattr("martforge.llm.decontamination.MOST_WINDOWS", most)
        found = sorted(find_passages(documents, bench).collect(), key=lambda r: (r.doc_id, r.n_words))
        assert [(r.doc_id, r.n_hit, r.items) for r in found] == [(1, 13, ["q1"]), (2, 2, ["q2"]), (3, 0, []), (4, 0, []), (5, 0, []), (5, 0, [])]
        assert [found[1].text[p.start : p.end] for p in found[1].passages] == ["short item"]
        assert rows[0][1][found[0].passages[0].start : found[0].passages[0].end] == rows[0][1][3:-4]
    assert find_passages(documents, bench.limit(0)).where("n_hit > 0").count() == 0


def test_quality_on_held_out_texts(spark):
    rows = [(i, " ".join(sentence(i, 40)) if i % 4 else " ".join(w.upper() + "!!" for w in sentence(i, 5) * 8)) for i in range(400)]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = train_quality_model(documents, labels)
    scores = {r.doc_id: r.score for r in score_quality(documents, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 4 > 0) for i in range(300, 400)]) >= 0.97
    odd = score_quality(spark.createDataFrame([(1, None), (2, "")], SCHEMA), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert train_quality_model(documents, labels.limit(0)) is None and score_quality(documents, None).where("score < 1").count() == 0


def test_sharding(spark, texts, tmp_path):
    rows = shard_documents(spark.createDataFrame(texts + [texts[0]], SCHEMA), shards=3).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    assert len(rows) == len(texts) + 1 and all(sorted(p) == list(range(len(p))) for p in places.values())
    sizes = [random.Random(i).randint(0, 1000) for i in range(4096)]
    first = balanced_map(sizes, 16)
    grown = rebalanced_map(first, sizes, 17)
    loads = Counter()
    for slot, shard in enumerate(grown.shard_of):
        loads[shard] += sizes[slot]
        assert shard in (first.shard_of[slot], 16)
    assert max(loads.values()) < 1.02 * min(loads.values())
    for version in (first, grown):
        version.write(spark, str(tmp_path / "map"))
    assert SlotMap.read(spark, str(tmp_path / "map")) == grown


def test_url_verdicts(spark):
    listed = spark.createDataFrame([("example.com", "/en/", "block"), ("com", "/", "allow"), ("example.com", "/en/ab", "allow")], "host string, path string, verdict string")
    urls = ["https://WWW.Example.com/en/x?q", "http://example.com/en/abc", "http://example.com", "http://notexample.com/en/", "http://a.org/", "example.com/en/", None]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id int, url string").withColumn("rule", F.lit("clash"))
    found = sorted(judge_urls(pages, listed, unlisted="unknown").distinct().collect())
    assert judge_urls(pages, listed).count() == 14
    assert [(r.rule, r.verdict) for r in found] == [
        ("example.com/en/", "block"), ("example.com/en/ab", "allow"), (None, "unknown"), ("com/", "allow"), (None, "unknown"), (None, "unknown"), (None, "unknown"),
    ]
    assert (found[0].host, found[0].path, found[5].host) == ("www.example.com", "/en/x", "")


def test_nearest_vectors(spark):
    r = np.random.default_rng(5)
    vectors = r.normal(size=(600, 32))
    vectors[100:140] = vectors[100]  # copies, so that ties occur
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [1.0]), (904, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in sorted(nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()):
        found[row.query_id].append(row.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for q in range(0, 600, 50):
        scores = (unit @ unit[q]).round(12)
        scores[q] = -2
        right += len(set(np.lexsort((np.arange(600), -scores))[:5]) & set(found[q]))
    assert set(found) == set(range(0, 600, 50)) and right >= 0.9 * 60 and found[100] == [101, 102, 103, 104, 105]
    assert nearest_vectors(table.limit(0), table).count() == 0
