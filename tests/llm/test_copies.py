import random

import numpy as np
import pyarrow as pa
import pytest

from tastelake.llm import exact, near
from tastelake.sources.lake import Workspace

SHARED = ["", None, " ", "one text", "one text", "One text", "x" * 300_000, "x" * 300_000]


def words(rng, n):
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


def test_copy_report_agrees_with_grouping_in_python(documents):
    rng = random.Random(1)
    rows = [(i, rng.choice(SHARED)) for i in range(120)] + [(200 + i, f"only {i}") for i in range(50)]
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    found = {r.doc_id: r for r in exact.copy_report(documents(rows)).collect()}
    assert len(found) == len(rows)
    for ids in groups.values():
        for i in ids:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(ids), len(ids), i == max(ids))


@pytest.fixture
def hashes(documents):
    """30,000 single texts and 2,000 that stand twice."""
    return documents([(i, f"text {i % 32_000}") for i in range(34_000)]).selectExpr("doc_id", "sha2(text, 256) sha")


def test_the_filter_holds_all_repeated_hashes_and_few_others(spark, hashes):
    marked = exact.maybe_repeated(hashes, "sha", *exact.repeated_filter(hashes, "sha", Workspace(spark, "filter")), "maybe")
    found = {r.doc_id for r in marked.where("maybe").collect()}
    repeated = {*range(2000), *range(32_000, 34_000)}
    assert repeated <= found and len(found - repeated) < 1000
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan  # looking rows up moves none of them


def test_a_full_filter_changes_no_result(spark, hashes, monkeypatch):
    monkeypatch.setattr(exact, "MAX_BLOCKS", 1)
    monkeypatch.setattr(exact, "WORDS", 1)
    marked = exact.maybe_repeated(hashes, "sha", *exact.repeated_filter(hashes, "sha", Workspace(spark, "filter")), "maybe")
    assert marked.where("maybe").count() == 34_000
    report = exact.copy_report(hashes, "doc_id", "sha")
    assert report.where("kept").count() == 32_000 and report.where("group_size = 2").count() == 4000


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (None, "a", 3), (None, "b", 4), (None, None, 5), (2, "", 6)],
                                 "doc_id long, text string, _sha int")
    report = exact.copy_report(rows).collect()
    assert len(report) == 6 and sum(r.kept for r in report) == 3
    kept = exact.drop_copies(rows)
    assert kept.columns == rows.columns and sorted(r.text or "" for r in kept.collect()) == ["", "a", "b"]


def test_empty_tables(documents):
    assert exact.copy_report(documents([])).count() == 0
    assert exact.drop_copies(documents([])).count() == 0
    assert near.near_duplicate_classes(documents([])).count() == 0


def similarity(a, b):
    a, b = ({tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in (a.split(), b.split()))
    return len(a & b) / len(a | b)


def test_near_duplicates_are_joined_and_others_are_not(documents):
    rng = random.Random(4)
    rows, family = [], {}
    for f in range(12):
        text = words(rng, 150)
        for _ in range(rng.choice((1, 2, 30))):
            copy = list(text)
            if rng.random() < 0.8:
                copy[rng.randrange(150)] = "changed"
            family[len(rows)] = f
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, ""), (901, None), (902, "two words"), (903, "two words"), (904, "other words"), (None, "two words")]
    found = {r.doc_id: r for r in near.near_duplicate_classes(documents(rows)).collect()}
    for a in family:
        for b in family:
            if similarity(rows[a][1], rows[b][1]) >= 0.82:
                assert found[a].class_id == found[b].class_id
            if family[a] != family[b]:
                assert found[a].class_id != found[b].class_id
    assert found[900].class_id == found[901].class_id == 900
    assert (found[902].class_id, found[903].class_id, found[904].class_size, found[None].class_id) == (902, 902, 1, None)
    kept = near.drop_near_duplicates(documents(rows))
    assert kept.count() == 12 + 3 + 1 and kept.columns == ["doc_id", "text", "lang", "n_chars"]


def test_a_large_family_just_around_the_threshold(documents, monkeypatch):
    """Every two texts of at least the threshold share a class, though most texts are less alike."""
    monkeypatch.setattr(near, "PART_TEXTS", 200)
    rng = random.Random(8)
    original, texts = words(rng, 300), []
    for i in range(1500):
        copy = list(original)
        for at in rng.sample(range(300), 5 if i % 3 else 4):
            copy[at] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = [{t[i:i + 5] for i in range(296)} for t in (tuple(t.split()) for t in texts)]
    number = {s: i for i, s in enumerate({s for own in sets for s in own})}
    table = np.zeros((len(texts), len(number)), np.float32)
    for i, own in enumerate(sets):
        table[i, [number[s] for s in own]] = 1
    shared = table @ table.T
    size = shared.diagonal()
    a, b = np.nonzero(np.triu(shared / (size[:, None] + size - shared) >= near.THRESHOLD, 1))
    rows = documents(list(enumerate(texts)))
    idf, column = near.idf_weights(rows, "text"), pa.array(texts)
    alike = np.concatenate([near.weighted_jaccard(column.take(pa.array(a[i:i + 2000])), column.take(pa.array(b[i:i + 2000])), idf)
                            for i in range(0, len(a), 2000)]) >= near.THRESHOLD
    links = np.stack((a, b), 1)[alike]
    found = {r.doc_id: r.class_id for r in near.near_duplicate_classes(rows).collect()}
    assert len(links) > 500 and len(set(found.values())) > 1
    assert sum(found[a] != found[b] for a, b in links.tolist()) <= len(links) // 1000


def test_weighted_jaccard_of_repeated_shingles():
    flat = np.ones(near.DF_SLOTS, np.float32)
    a, b = pa.array(["a a a a a a a", "x y", ""]), pa.array(["a a a a a", "x y", ""])
    assert near.weighted_jaccard(a, b, flat).tolist() == [1 / 3, 1.0, 0.0]
