"""Choose documents that resemble a target collection, by importance resampling.

Texts are seen as bags of hashed runs of one to three words. A bucket that is more frequent in
the target than in the corpus has a positive gain, and a document's weight is the sum of its
gains (Xie et al., 2023). Adding Gumbel noise to the weights and taking the greatest sums draws
without replacement, in proportion to the exponential of the weights.

The last score drawn is found without sorting the corpus: every block of scores sends its
median, the median of these weighted by block size splits what is left, and the side that can't
hold the score sought is discarded. That is a quarter of the rest at least, each time. Only the
documents drawn are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.llm.columns import per_batch
from tastelake.sources.lake import Workspace

BUCKETS = 10_000
SEED = 42
MIN_WORDS = 20
#: Percent of the documents with enough words that are drawn.
PERCENT = 5

#: Letters and digits stay, in lower case, as do all bytes of other scripts; the rest is space.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
#: A long text is read in pieces of about this many bytes.
_PIECE = 1 << 20
#: Scores of one block, of which one median is sent, and those that the driver sorts itself.
BLOCK, FEW = 500_000, 5_000


def features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words in each piece of a text, and the buckets of the runs ending there."""
    data, start, before = text.translate(_WORD_BYTES), 0, []
    while start < len(data):
        end = data.find(b" ", start + _PIECE)
        end = len(data) if end < 0 else end
        own = data[start:end].split()
        words, known, start = before + own, len(before), end
        # The checksum of a run goes on from that of the run without its last word.
        spaced = [b" " + w for w in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = list(map(crc32, spaced[2:], two))
        yield len(own), np.array(one[known:] + two[max(known - 1, 0):] + three, np.int64) % BUCKETS
        before = words[-2:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, waiting, size = np.zeros(BUCKETS, np.int64), [], 0
    for batch in batches:
        for text in batch.column(0).cast(pa.binary()):
            for _, buckets in features(text.as_py() or b""):
                waiting.append(buckets)
                size += len(buckets)
                if size > _PIECE:
                    total += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
                    waiting, size = [], 0
    total += np.bincount(np.concatenate([*waiting, np.zeros(0, np.int64)]), minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])


def bucket_counts(df: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    rows = (df.select(text_col).mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect())
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded
    down, with one added to every count."""
    whole, aim = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * aim)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: object, seed: int = SEED) -> int:
    """A thousand times a draw from the Gumbel distribution, fixed by the seed and the id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def _scores(gains: np.ndarray, seed: int):
    def batch(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for doc_id, text in zip(ids.to_pylist(), texts.cast(pa.binary())):
            n_words = n_features = weight = 0
            for own, buckets in features(text.as_py() or b""):
                n_words, n_features, weight = n_words + own, n_features + len(buckets), weight + int(gains[buckets].sum())
            rows.append((n_words, n_features, weight, weight + noise(doc_id, seed)))
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight", "score"])
    return batch


Key = tuple[int, int, int]


def _medians(pivot: Key | None):
    """(after, n, median) of each block of keys, those before and after ``pivot`` apart."""
    def side(keys: np.ndarray, after: bool) -> list[tuple]:
        if not len(keys):
            return []
        order = np.lexsort(keys.T[::-1])
        return [(after, len(keys), *keys[order[(len(keys) - 1) // 2]].tolist())]

    def block(keys: np.ndarray) -> pa.RecordBatch:
        a, b, c = keys.T
        if pivot is None:
            rows = side(keys, False)
        else:
            p, q, r = pivot
            before = (a < p) | ((a == p) & ((b < q) | ((b == q) & (c < r))))
            same = (a == p) & (b == q) & (c == r)
            rows = side(keys[before], False) + side(keys[~before & ~same], True)
        after, *numbers = zip(*rows) if rows else [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(after, pa.bool_()), *(pa.array(n, pa.int64()) for n in numbers)],
                                          ["after", "n", "a", "b", "c"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(np.stack([c.to_numpy() for c in batch.columns], 1))
            size += len(waiting[-1])
            if size >= BLOCK:
                yield block(np.concatenate(waiting))
                waiting, size = [], 0
        if size:
            yield block(np.concatenate(waiting))
    return run


def kth_key(keys: DataFrame, k: int) -> Key:
    """The key at place ``k`` (from 1) of a stored table with three columns of distinct whole
    numbers, in ascending order.

    Tasks send one or two rows for each ``BLOCK`` keys that are left. What is left shrinks by
    a quarter at least with every pass, and the last few keys are sorted at once."""
    names = keys.columns
    whole = F.struct(*names)
    literal = lambda key: F.struct(*[F.lit(v).cast("bigint").alias(n) for v, n in zip(key, names)])
    left, pivot = keys, None
    while True:
        sides: dict[bool, list] = {False: [], True: []}
        for after, n, *median in left.mapInArrow(_medians(pivot), "after boolean, n long, a long, b long, c long").collect():
            sides[after].append((tuple(median), n))
        before = sum(n for _, n in sides[False])
        if pivot is not None and k == before + 1:
            return pivot
        after = k > before
        if after:
            k -= before + (pivot is not None)
        if pivot is not None:
            left = left.where(whole > literal(pivot) if after else whole < literal(pivot))
        medians, size = sorted(sides[after]), sum(n for _, n in sides[after])
        if not 1 <= k <= size:
            raise ValueError("there are fewer keys than that")
        if size <= FEW:
            return sorted(map(tuple, left.collect()))[k - 1]
        below = np.cumsum([n for _, n in medians])
        pivot = medians[int(np.searchsorted(below, (size + 1) // 2))][0]


def resample(df: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
             percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """One row for each row of ``df``: ``id_col``, n_features, weight, score, rank.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred (rounded down) are
    drawn: those with the greatest scores, ties going to the lesser id. rank numbers them from
    1 in that order and is null for all others. Ids are whole numbers; a null id draws like an
    empty one and comes last among ties. Rows that repeat an id and a text have equal scores
    and a rank each. A null text is empty: it has no features and weight 0. With an empty
    target every document is still scored. Other columns are ignored."""
    gains = bucket_gains(bucket_counts(df, text_col), bucket_counts(target, target_col))
    work = Workspace(df.sparkSession, "importance")
    found = per_batch(_scores(gains, seed), "struct<n_words:bigint,n_features:bigint,weight:bigint,score:bigint>")
    scored = work.save(df.select(F.col(id_col).alias("id"), found(F.col(id_col), F.col(text_col)).alias("_found"))
                       .select("id", "_found.*", F.monotonically_increasing_id().alias("row")), "scores")
    enough = F.col("n_words") >= min_words
    n_drawn = scored.where(enough).count() * percent // 100
    result = lambda rows, rank: rows.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
    undrawn = F.lit(None).cast("bigint")
    if not n_drawn:
        return result(scored, undrawn)
    order = [(-F.col("score")).alias("a"), F.coalesce(F.col("id").cast("bigint"), F.lit(2**63 - 1)).alias("b"), F.col("row").alias("c")]
    last = kth_key(scored.where(enough).select(*order), n_drawn)
    drawn = enough & (F.struct(*order) <= F.struct(*[F.lit(v).cast("bigint").alias(n) for v, n in zip(last, "abc")]))
    # Rows of a sorted table are numbered within its parts, and each part goes on from the one before.
    place = F.monotonically_increasing_id()
    winners = work.save(scored.where(drawn).orderBy(*order).withColumn("place", place), "drawn")
    part = F.shiftright("place", 33)
    sizes = sorted(winners.groupBy(part.alias("part")).count().collect())
    starts, total = [], 0
    for number, size in sizes:
        starts.append((number, total))
        total += size
    starts = df.sparkSession.createDataFrame(starts, "_part long, _start long")
    ranked = winners.join(F.broadcast(starts), part == F.col("_part"))  # one row for each task of the sort
    rank = F.col("_start") + F.col("place").bitwiseAND(F.lit(2**33 - 1)) + 1
    return result(scored.where(~drawn), undrawn).unionByName(result(ranked, rank))
