"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

1. Document frequencies of all five-word shingles are summed in a table of fixed size.
2. Every text gets ``BANDS * ROWS`` samples by improved consistent weighted sampling
   (Ioffe, 2010): two texts have a sample in common with a probability equal to the
   weighted Jaccard similarity of their shingles. Samples are joined into bands.
3. Texts that agree in a band are compared with two centers of that band's bucket by
   their exact weighted Jaccard similarity. Links of at least the threshold form classes
   as connected components. Most buckets are one class after this.
4. In every other bucket the texts that are no centers are compared with each other,
   but for those of the bucket's main class, and the links found join classes. Large
   buckets are cut into parts, and each pair of parts is compared on its own.

So all texts that agree in a band are compared or known to be of one class. Step 4 takes
time with the square of a bucket's size if its texts are alike but below the threshold.

Equal texts are collapsed before step 3 and get the class of their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.llm import textbytes as tb
from tastelake.llm.columns import unused
from tastelake.llm.exact import text_sha256
from tastelake.operators.graph import link_components
from tastelake.sources.lake import Workspace

WIDTH = 5
THRESHOLD = 0.8
#: At a similarity of 0.8 a pair shares a band with probability 1 - (1 - 0.8**3)**12 = 0.9998.
BANDS, ROWS = 12, 3

#: Shingles fall into so many slots by hash, and a slot has the frequencies of all its
#: shingles. A text has some hundred shingles, so a slot holds well under a hundredth of
#: all documents by chance, at any size of the corpus; only more common shingles stand out.
DF_SLOTS = 1 << 18

#: How much more a rare shingle weighs than one in every document. Small, because the
#: shingles of a large group of near copies are common as well, and its members must
#: still reach the threshold.
IDF_SHARE = 0.2

#: A part of a large bucket has about this many texts and bytes at most.
PART_TEXTS, PART_BYTES = 1000, 2_000_000

_POOL = 1 << 16
_rng = np.random.default_rng(77)
_R = _rng.gamma(2.0, 1.0, _POOL).astype(np.float32) + np.float32(1e-4)
_LOG_C = np.log(_rng.gamma(2.0, 1.0, _POOL) + 1e-9).astype(np.float32)
_BETA = _rng.random(_POOL, np.float32)
_PICK = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _weighted(texts: pa.Array, idf: np.ndarray | None, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, text, weight) of each text's distinct shingles, sorted by text, then key. The
    weight is the count in the text times the shingle's idf weight."""
    hashes, text = tb.shingles(tb.words(*tb.utf8(texts)), width)
    both, count = np.unique((text.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)), return_counts=True)
    key = both & np.uint64((1 << 48) - 1)
    weight = count.astype(np.float32)
    if idf is not None:
        weight *= idf[(key & np.uint64(len(idf) - 1)).astype(np.int64)]
    return key, (both >> np.uint64(48)).astype(np.int64), weight


def _slot_counts(slots: int, width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.int64)
        for batch in batches:
            for texts in tb.groups(batch.column(0)):
                key, text, _ = _weighted(texts, None, width)
                seen = np.unique(text * slots + (key & np.uint64(slots - 1)).astype(np.int64))
                total += np.bincount(seen % slots, minlength=slots)
        slot = np.flatnonzero(total)
        for i in range(0, len(slot), 50_000):
            part = slot[i:i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["slot", "n"])
    return count


def idf_weights(texts: DataFrame, text_col: str, width: int = WIDTH, slots: int = DF_SLOTS) -> np.ndarray:
    """The idf weight of each shingle slot, from 1 for a shingle of every text to
    1 + IDF_SHARE for the rarest, counted over all texts. Its size is ``slots``."""
    counts = (texts.select(F.lower(F.col(text_col)).alias("text"))
              .mapInArrow(_slot_counts(slots, width), "slot long, n long")
              .groupBy("slot").agg(F.sum("n").alias("n")))
    found = counts.toPandas()
    total = max(texts.count(), 1)
    df = np.ones(slots)
    df[found["slot"].to_numpy(np.int64)] = np.maximum(found["n"].to_numpy(np.float64), 1)
    return (1 + IDF_SHARE * np.log(np.maximum(total / df, 1)) / np.log(max(total, 2))).astype(np.float32)


def band_keys(texts: pa.Array, idf: np.ndarray, width: int = WIDTH, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """A (texts, bands) array of band keys; all 0 for a text without words."""
    key, text, weight = _weighted(texts, idf, width)
    out = np.zeros((len(texts), bands), np.int64)
    if not len(key):
        return out
    log_weight = np.log(weight)
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    index = np.arange(len(key), dtype=np.uint64)
    for band in range(bands):
        joined = np.full(len(first), band + 1, np.uint64)
        for k in range(band * rows, band * rows + rows):
            # The random variates of a shingle for sample k come from a pool, by hash.
            j = ((key * _PICK[k]) >> np.uint64(48)).astype(np.int64)
            r, beta = _R[j], _BETA[j]
            step = np.floor(log_weight / r + beta)
            log_a = _LOG_C[j] - r * (step - beta) - r
            order = (np.clip(log_a + 64, 0, 127.99).astype(np.float64) * 2**25).astype(np.uint64) << np.uint64(32)
            least = np.minimum.reduceat(order | index, first) & np.uint64(0xFFFFFFFF)
            at = least.astype(np.int64)
            joined = tb.mix(joined * _PICK[255] + tb.mix(key[at] + step[at].astype(np.int64).astype(np.uint64) * _PICK[254]))
        out[text[first], band] = joined.view(np.int64)
    return out


def weighted_jaccard(a: pa.Array, b: pa.Array, idf: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Weighted Jaccard similarity of a[i] and b[i]: the sum of the lesser weights over the
    sum of the greater ones. 0 if neither has words."""
    n = len(a)
    sides = [_weighted(x, idf, width) for x in (a, b)]
    key = np.concatenate([(t.astype(np.uint64) << np.uint64(48)) | k for k, t, _ in sides])
    weight = np.concatenate([w for _, _, w in sides]).astype(np.float64)
    order = np.argsort(key, kind="stable")
    key, weight = key[order], weight[order]
    same = np.flatnonzero(key[1:] == key[:-1])
    lesser = np.bincount((key[same] >> np.uint64(48)).astype(np.int64), np.minimum(weight[same], weight[same + 1]), n)
    both = np.bincount((key >> np.uint64(48)).astype(np.int64), weight, n)
    return lesser / np.maximum(both - lesser, 1e-12)


def _alike(texts: pa.Array, idf: np.ndarray, width: int, threshold: float) -> np.ndarray:
    """Whether text i and text j have a weighted Jaccard similarity of at least ``threshold``,
    for all pairs of some texts, by matrix products over the shingles that several have."""
    key, text, count = _weighted(texts, None, width)
    n, count = len(texts), count.astype(np.int64)
    # A shingle that occurs c times is c columns, so that products add up the lesser counts.
    level = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    key, text = np.repeat(key, count), np.repeat(text, count)
    weight = idf[(key & np.uint64(len(idf) - 1)).astype(np.int64)].astype(np.float64)
    own = np.bincount(text, weight, n)
    _, column, used = np.unique(tb.mix(key + level.astype(np.uint64) * _PICK[254]), return_inverse=True, return_counts=True)
    number = np.cumsum(used > 1) - 1
    several = np.flatnonzero(used[column] > 1)
    several = several[np.argsort(column[several], kind="stable")]
    column, text, weight = number[column[several]], text[several], np.sqrt(weight[several])
    lesser = np.zeros((n, n))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, (start, start + 2048))
        part = np.zeros((n, min(2048, int(column[-1]) + 1 - start)))
        part[text[a:b], column[a:b] - start] = weight[a:b]
        lesser += part @ part.T
    return lesser >= threshold * np.maximum(own[:, None] + own - lesser, 1e-12) - 1e-9


def _joined(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that a chain joins it to."""
    first = np.full(len(alike), -1)
    for i in range(len(alike)):
        new = np.array([i]) if first[i] < 0 else np.zeros(0, np.int64)
        while len(new):
            first[new] = i
            new = np.flatnonzero(alike[new].any(0) & (first < 0))
    return first


def _links_between_classes(idf: np.ndarray, width: int, threshold: float):
    def links(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, label = group["id"], group["label"]
        first = pa.array(_joined(_alike(pa.concat_arrays(group["text"].chunks), idf, width, threshold)))
        found = pa.table({"u": ids, "v": ids.take(first)})
        return found.filter(pc.not_equal(label, label.take(first)))
    return links


def _uncompared(banded: DataFrame, centers: DataFrame, classes: DataFrame, work: Workspace) -> DataFrame:
    """(bucket, pair, id, label) of the texts that are still to be compared with each other:
    all of one bucket and pair. Texts of one bucket are left out if they are of one class."""
    rest = (banded.join(centers.where("n > 3"), "bucket").where(~F.array_contains("centers", F.col("id")))
            .select("bucket", "id", "size"))
    rest = work.save(rest.join(classes, rest["id"] == classes["u"], "left")
                     .select("bucket", "id", "size", F.coalesce("component", "id").alias("label")), "rest")
    by_class = rest.groupBy("bucket", "label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"))
    buckets = (by_class.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("classes"), F.sum("n").alias("n"), F.sum("size").alias("size"),
        F.bit_xor("members").alias("members"), F.max(F.struct("n", "size", "label")).alias("main"))
        .where("classes > 1"))
    # Several bands often have a bucket of the same texts: one of them is enough.
    buckets = buckets.groupBy("members", "n", "size").agg(F.min_by(F.struct("bucket", "main"), "bucket").alias("b"))
    parts = lambda n, size: F.ceil(F.greatest(n / PART_TEXTS, size / PART_BYTES)).cast("int")
    whole, apart = parts(F.col("n"), F.col("size")) <= 1, F.col("b.main.n") * 2 >= F.col("n")
    buckets = work.save(buckets.select(
        "b.bucket", F.when(~whole & apart, F.col("b.main.label")).alias("main"),
        F.when(whole, 1).when(apart, parts(F.col("n") - F.col("b.main.n"), F.col("size") - F.col("b.main.size")))
        .otherwise(parts(F.col("n"), F.col("size"))).alias("others"),
        F.when(~whole & apart, parts(F.col("b.main.n"), F.col("b.main.size"))).otherwise(0).alias("mains")), "open")
    place, total = F.xxhash64("id", "bucket"), F.col("others") + F.col("mains")
    members = rest.join(buckets, "bucket").withColumn(
        "part", F.when(F.col("label") == F.col("main"), F.col("others") + F.pmod(place, "mains"))
        .otherwise(F.pmod(place, "others")).cast("int"))
    # Parts of the main class are compared with all parts but each other.
    partners = F.filter(F.sequence(F.lit(0), total - 1), lambda p: (total == 1) | (
        (p != F.col("part")) & ((p < F.col("others")) | (F.col("part") < F.col("others")))))
    return members.select("bucket", "id", "label", F.explode(F.transform(
        partners, lambda p: F.struct(F.least(p, "part").alias("a"), F.greatest(p, "part").alias("b")))).alias("pair"))


def _pieces(n_bytes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    start, total = 0, np.concatenate(([0], np.cumsum(n_bytes)))
    while start < len(n_bytes):
        end = max(int(np.searchsorted(total, total[start] + limit, "right")) - 1, start + 1)
        end = min(end, start + 60_000, len(n_bytes))
        yield start, end
        start = end


def near_duplicate_classes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = THRESHOLD, width: int = WIDTH) -> DataFrame:
    """One row for each row of ``df``: ``id_col``, class_id, class_size.

    Documents are in one class if a chain of links joins them: equal texts, or texts with
    a weighted Jaccard similarity of at least ``threshold`` over lower-cased shingles of
    ``width`` words. class_id is the least id of the class. Texts without words (null,
    empty, blank) are alike only if they are equal, with null as empty. Rows that share an
    id count as one document. A row with a null id is in no class: its class_id is null
    and its class_size 1. Other columns are ignored."""
    work = Workspace(df.sparkSession, "near")
    docs = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    idf = idf_weights(docs, "text", width)

    @F.arrow_udf("array<bigint>")
    def keys_of(texts: pa.Array) -> pa.Array:
        parts = [band_keys(x, idf, width) for x in tb.groups(texts)]
        flat = np.concatenate(parts).ravel() if parts else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS), pa.array(flat))

    # Equal texts first: only the least id of each text goes on, and copies follow it.
    signed = work.save(docs.where("id is not null").select(
        "id", text_sha256(F.col("text")).alias("sha"), F.octet_length("text").alias("size"), keys_of(F.lower("text")).alias("bands")), "signatures")
    firsts = work.save(signed.groupBy("sha").agg(F.min("id").alias("first")), "texts")
    copies = signed.select("id", "sha").join(firsts, "sha").where("id <> first").select(
        F.col("id").alias("u"), F.col("first").alias("v"))

    alone = signed.join(firsts, (signed["id"] == firsts["first"]) & (signed["sha"] == firsts["sha"]), "left_semi")
    banded = work.save(alone.select("id", "size", F.explode("bands").alias("bucket")).where("bucket <> 0"), "buckets")
    centers = work.save(banded.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(F.xxhash64("id", "bucket").alias("h"), "id")).alias("low"),
        F.max(F.struct(F.xxhash64("id", "bucket").alias("h"), "id")).alias("high")).where("low.id <> high.id")
        .select("bucket", "n", F.array("low.id", "high.id").alias("centers")), "centers")
    pairs = work.save(banded.join(centers, "bucket").select("id", F.explode("centers").alias("center"))
                      .where("id <> center").select(F.least("id", "center").alias("a"), F.greatest("id", "center").alias("b"))
                      .distinct(), "pairs")

    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        size = np.diff(tb.utf8(a)[1]) + np.diff(tb.utf8(b)[1])
        parts = [weighted_jaccard(a.slice(i, j - i), b.slice(i, j - i), idf, width) for i, j in _pieces(size, tb.GROUP_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    # Of the texts only those in a pair go on, and only they are shuffled again.
    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = work.save(docs.join(involved.hint("shuffle_hash"), "id", "left_semi"), "candidates")
    alike = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
             .select("a", "b", similarity(F.lower("text_a"), F.lower("text_b")).alias("similarity")))
    links = work.save(alike, "links").where(F.col("similarity") >= threshold).select(F.col("a").alias("u"), F.col("b").alias("v"))

    found = work.save(link_components(links.unionByName(copies)), "classes")
    rest = work.save(_uncompared(banded, centers, found, work), "uncompared")
    if not rest.isEmpty():
        id_type = docs.schema["id"].dataType.simpleString()
        more = work.save(rest.join(texts.select("id", F.lower("text").alias("text")), "id").groupBy("bucket", "pair")
                         .applyInArrow(_links_between_classes(idf, width, threshold), f"u {id_type}, v {id_type}"), "more")
        found = work.save(link_components(found.withColumnRenamed("component", "v").unionByName(more)), "classes")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    known = work.save(found.join(work.save(sizes, "sizes"), "component"), "members")
    return (df.select(F.col(id_col).alias("_id")).join(known, F.col("_id") == F.col("u"), "left")
            .select(F.col("_id").alias(id_col), F.coalesce("component", "_id").alias("class_id"),
                    F.coalesce("n", F.lit(1)).cast("bigint").alias("class_size")))


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         threshold: float = THRESHOLD) -> DataFrame:
    """``df`` with one document of each class of near duplicates: the one with the least id.
    Rows with a null id stay."""
    gone = unused(df, "_gone")
    drop = (near_duplicate_classes(df, id_col, text_col, threshold)
            .where(F.col("class_id") != F.col(id_col)).select(F.col(id_col).alias(gone)).distinct())
    return df.join(drop.hint("shuffle_hash"), df[id_col] == drop[gone], "left_anti")
