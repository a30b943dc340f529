"""Exact de-duplication: a Bloom filter of repeated hashes decides which rows shuffle.

The first pass counts 64-bit hashes, without their rows, and puts those that two or more rows
have into a Bloom filter, sized by their number. The second pass looks every row up in the
filter. A row that is not in it has no copy anywhere and passes straight through; only the
others are shuffled and compared by their full SHA-256. A row that the filter lets through by
chance is compared in vain, and changes no result.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelake.llm.columns import unused
from tastelake.sources.lake import Workspace

#: Bits of the filter for each repeated hash, of which ``HASHES`` are set: about one single row in
#: a hundred passes. They lie in one 64-bit word, so that a look-up reads one word.
BITS_PER_HASH, HASHES = 16, 4
#: Words in one row of the filter's table, and the most rows it may have: it is broadcast, and
#: takes 512 MB at the most. With over 250 million repeated texts more single rows pass.
WORDS, MAX_BLOCKS = 64, 1 << 20


def text_sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _key(sha: Column) -> Column:
    """The first 60 bits of a hash."""
    return F.conv(F.substring(sha, 1, 15), 16, 10).cast("bigint")


def _mask(sha: Column) -> Column:
    """A word with the bits that a hash sets in its word of the filter."""
    digits = [F.conv(F.substring(sha, 17 + 2 * i, 2), 16, 10).cast("int").bitwiseAND(F.lit(63)) for i in range(HASHES)]
    mask = F.lit(0).cast("bigint")
    for digit in digits:
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), digit))
    return mask


def repeated_filter(hashes: DataFrame, sha: str, work: Workspace) -> tuple[DataFrame, int]:
    """First pass: the filter as rows (_block, _words), and the number of its words."""
    counted = hashes.groupBy(_key(F.col(sha)).alias("key"), _mask(F.col(sha)).alias("mask")).agg(F.count(F.lit(1)).alias("n"))
    repeated = work.save(counted.where("n > 1").select("key", "mask"), "repeated")
    wanted = repeated.count() * BITS_PER_HASH // (64 * WORDS) + 1
    n_words = WORDS * min(1 << (wanted - 1).bit_length(), MAX_BLOCKS)
    words = repeated.groupBy(F.pmod("key", F.lit(n_words)).alias("word")).agg(F.bit_or("mask").alias("bits"))
    by_place = F.map_from_entries(F.collect_list(F.struct(F.pmod("word", F.lit(WORDS)).cast("int").alias("at"), "bits")))
    blocks = words.groupBy(F.floor(F.col("word") / WORDS).alias("_block")).agg(by_place.alias("_m"))  # WORDS entries at most
    filled = F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), lambda i: F.coalesce(F.try_element_at("_m", i), F.lit(0).cast("bigint")))
    return work.save(blocks.select("_block", filled.alias("_words")), "filter"), n_words


def maybe_repeated(df: DataFrame, sha: str, blocks: DataFrame, n_words: int, flag: str) -> DataFrame:
    """Second pass: add ``flag``, true where the filter has the row's hash. No row moves."""
    word = F.pmod(_key(F.col(sha)), F.lit(n_words))
    found = df.join(F.broadcast(blocks), F.floor(word / WORDS) == F.col("_block"), "left")
    bits = F.get("_words", F.pmod(word, F.lit(WORDS)).cast("int"))
    hit = F.coalesce(bits.bitwiseAND(_mask(F.col(sha))) == _mask(F.col(sha)), F.lit(False))
    return found.withColumn(flag, hit).drop("_block", "_words")


def copy_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``df``: ``id_col``, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical; null counts as empty. Of equal texts the row
    with the largest id stays. A null id is smaller than any other. Rows that repeat both
    text and id are copies of each other, and exactly one of them stays. An empty input
    gives an empty report; other columns are ignored."""
    work = Workspace(df.sparkSession, "exact")
    rows = work.save(df.select(F.col(id_col).alias("id"), text_sha256(F.col(text_col)).alias("sha"),
                               F.monotonically_increasing_id().alias("row")), "hashes")
    marked = maybe_repeated(rows, "sha", *repeated_filter(rows, "sha", work), "maybe")
    single = marked.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "sha")
    shuffled = marked.where("maybe").select("id", "sha", "row")
    # Written first, so that Spark can split the join where one text has very many copies.
    best = work.save(shuffled.groupBy("sha").agg(F.max(F.struct("id", "row")).alias("best"),
                                                 F.count(F.lit(1)).alias("group_size")), "groups")
    compared = shuffled.join(best, "sha").select(
        "id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "sha")
    report = single.unionByName(compared).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))
    return report


def drop_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with one row of each text: the one with the largest id, as in ``copy_report``.

    Rows without a possible copy are never shuffled. Where rows repeat text and id but
    differ in other columns, any one of them stays."""
    sha, flag, best = unused(df, "_sha"), unused(df, "_maybe"), unused(df, "_keep")
    work = Workspace(df.sparkSession, "exact")
    hashed = df.withColumn(sha, text_sha256(F.col(text_col)))
    rows = work.save(hashed.select(F.col(id_col).alias("id"), F.col(sha).alias("sha")), "hashes")
    words = repeated_filter(rows, "sha", work)
    marked = maybe_repeated(hashed, sha, *words, flag)
    groups = (maybe_repeated(rows, "sha", *words, "maybe").where("maybe").groupBy("sha")
              .agg(F.max("id").alias(best)).withColumnRenamed("sha", "_group"))
    copies = marked.where(F.col(flag))
    kept = (copies.join(groups, (copies[sha] == groups["_group"]) & copies[id_col].eqNullSafe(groups[best]), "left_semi")
            .dropDuplicates([sha, id_col]))
    return marked.where(~F.col(flag)).select(*df.columns).unionByName(kept.select(*df.columns))
