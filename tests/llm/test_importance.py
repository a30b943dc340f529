"""Importance resampling against a plain reading of its rules."""

import hashlib
import math
import random
import re
import zlib

import pytest

from tastelake.llm import importance


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def buckets_of(text):
    words = words_of(text)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def counts_of(texts):
    out = [0] * 10_000
    for text in texts:
        for b in buckets_of(text):
            out[b] += 1
    return out


def plainly(docs, target, percent=5):
    s, t = counts_of([x for _, x in docs]), counts_of(target)
    total_s, total_t = sum(s), sum(t)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000)))) for b in range(10_000)]
    rows = []
    for i, text in docs:
        own = buckets_of(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words_of(text))))
    enough = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(enough[:percent * len(enough) // 100])}
    return {r[0]: (*r[1:4], rank.get(r[0])) for r in rows}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["Tea", "ring", "été", "größe", "42", "don't", "x-ray", "語", "of", "the", "a_b"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice((0, 1, 2, 3, 19, 20, 60))))) for i in range(600)]
    return docs + [(900, None), (901, ""), (902, "..."), (903, "long Words here " * 90_000)]


def test_scores_and_ranks_follow_the_rules(spark, documents, rows):
    target = ["the tea of the ring " * 5, "größe 42", None]
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r[0]: tuple(r)[1:] for r in importance.resample(documents(rows), aim, percent=30).collect()}
    assert found == plainly(rows, target, 30)


def test_repeated_rows_empty_tables_and_null_ids(spark, documents):
    text = "one two three four five six seven eight nine ten " * 3
    docs = documents([(1, text)] * 40 + [(None, text)] * 20)
    none = spark.createDataFrame([], "text string")
    found = importance.resample(docs, none, percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 31))
    assert len(found) == 60 and len({r["score"] for r in found}) == 2
    assert importance.resample(docs.limit(0), none).count() == 0
    assert importance.resample(documents([(1, "short")]), none).collect()[0]["rank"] is None


@pytest.mark.parametrize("few, block", [(0, 50), (40, 100)])
def test_the_key_at_any_place_is_found(spark, monkeypatch, few, block):
    monkeypatch.setattr(importance, "FEW", few)
    monkeypatch.setattr(importance, "BLOCK", block)
    rng = random.Random(5)
    keys = [(rng.randrange(5), rng.randrange(-3, 3), i) for i in range(700)]
    table = spark.createDataFrame(keys, "a long, b long, c long").repartition(6)
    for k in (1, 350, 700):
        assert importance.kth_key(table, k) == sorted(keys)[k - 1]
    with pytest.raises(ValueError):
        importance.kth_key(table, 701)
