"""The friend graph: edges unpacked from friend lists, reach counts, connected
components and PageRank influence, all as iterative DataFrame jobs.

Iterative jobs write each round's state under the checkpoint folder and read it
back, so lineage stays one round long and a lost executor only re-reads files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.functions import trimmed_pieces
from tastelake.sources.lake import Workspace


def friend_edges(users: DataFrame) -> DataFrame:
    """Distinct (user_id, friend_id) listed in friend lists, as written: pieces
    trimmed, empty pieces, 'None' and the user's own id dropped."""
    pieces = users.select("user_id", F.explode(trimmed_pieces(F.col("friends"))).alias("friend_id"))
    return (pieces.where((F.col("friend_id") != "None") & (F.col("friend_id") != F.col("user_id")))
            .distinct())


def friend_reach_counts(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Per user: listed friends, those that are known users, and those listing back."""
    known = users.select(F.col("user_id").alias("friend_id")).distinct().withColumn("_known", F.lit(1))
    back = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id")) \
        .withColumn("_back", F.lit(1))
    flagged = (edges.join(known, "friend_id", "left").join(back, ["user_id", "friend_id"], "left"))
    per_user = (flagged.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_listed"), F.count("_known").alias("n_known"),
                     F.count("_back").alias("n_mutual")))
    return (users.select("user_id").distinct().join(per_user, "user_id", "left")
            .select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in ("n_listed", "n_known", "n_mutual")]))


def _vertices(users: DataFrame, edges: DataFrame) -> DataFrame:
    return (users.select(F.col("user_id").alias("v"))
            .unionByName(edges.select(F.col("friend_id").alias("v"))).distinct())


def _symmetric(e: DataFrame) -> DataFrame:
    e = e.where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def link_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Per vertex of the links (u, v), the least vertex of its connected component, as
    (u, component). Links may point either way and repeat; null ends are ignored.

    Alternates large-star and small-star rounds (Kiveris et al., 2014), which converge in
    O(log^2 n) rounds to stars centred on each component's least vertex. Each round takes
    the least neighbour of every vertex by partial aggregation and writes it before it
    joins back, so that Spark can split the join where one vertex has very many links.
    Raises if the rounds end before the stars are stable."""
    work = Workspace(links.sparkSession, "components")
    e = work.save(_symmetric(links.select("u", "v")), "links")
    state = None
    for _ in range(max_rounds):
        least = work.save(e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        large = e.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Every link now leads from a vertex to a smaller one.
        large = work.save(large.where(F.col("u") != F.col("v")).distinct(), "large")
        least = work.save(large.groupBy("u").agg(F.min("v").alias("m")), "smaller")
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        e = work.save(_symmetric(small.unionByName(least.select("u", F.col("m").alias("v")))), "links")
        for name in ("least", "large", "smaller"):
            work.drop(name)
        work.drop_older("links")
        now = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
        state = now
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(users: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Per vertex (every user and every listed friend id), the least vertex id of its
    connected component, direction ignored; see ``link_components``."""
    label = link_components(edges.select(F.col("user_id").alias("u"), F.col("friend_id").alias("v")), max_rounds)
    verts = _vertices(users, edges)
    return (verts.join(label, verts["v"] == label["u"], "left")
            .select(F.col("v").alias("user_id"), F.coalesce("component", "v").alias("component")))


def numbered_links(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """The edges (user_id, friend_id) as (src, dst) by the numbers of ``vertices`` (v, id), which take
    far less room than ids in every round of a job."""
    src = vertices.select(F.col("v").alias("user_id"), F.col("id").alias("src"))
    dst = vertices.select(F.col("v").alias("friend_id"), F.col("id").alias("dst"))
    return edges.join(src, "user_id").join(dst, "friend_id").select("src", "dst")


def pagerank(users: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             rounds_per_write: int = 5, max_rounds: int = 2000) -> DataFrame:
    """PageRank over the directed friend edges with uniform teleport and dangling
    mass spread uniformly; ranks sum to 1.

    With teleport and dangling redistribution both uniform, the ranks are the
    normalised solution of the leaky iteration p = (1 - d)/N + d * M p, in which
    dangling mass simply leaves. That iteration needs no global sum per round, so
    ``rounds_per_write`` rounds (a join and an aggregation each) run as one plan
    before the state is written to the checkpoint folder; the only driver values are
    the convergence statistic and the final total. Rounds shuffle numbers only: each vertex
    works out the share that every friend gets, and a link is two numbers."""
    work = Workspace(users.sparkSession, "pagerank")
    edges = work.save(edges.select("user_id", "friend_id"), "edges")
    verts = work.save(_vertices(users, edges).withColumn("id", F.monotonically_increasing_id()), "vertices")
    n = verts.count()
    if n == 0:
        return verts.select(F.col("v").alias("user_id"), F.lit(0.0).alias("rank"))
    links = work.save(numbered_links(verts, edges), "links")
    work.drop("edges")
    degrees = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
    nodes = work.save(verts.select("id").join(degrees, "id", "left"), "nodes")
    base = (1.0 - damping) / n
    ranked = lambda df, p: df.select("id", "deg", p.alias("p")).select("id", "p", (F.lit(damping) * F.col("p") / F.col("deg")).alias("share"))
    p = work.save(ranked(nodes, F.lit(base)), "ranks")
    for _ in range(0, max_rounds, rounds_per_write):
        cur = p
        for _ in range(rounds_per_write):
            contrib = (links.join(cur.select(F.col("id").alias("src"), "share"), "src")
                       .groupBy("dst").agg(F.sum("share").alias("c")))
            cur = ranked(nodes.join(contrib, nodes["id"] == contrib["dst"], "left"), F.lit(base) + F.coalesce("c", F.lit(0.0)))
        nxt = work.save(cur, "ranks")
        delta = (nxt.join(p.select("id", F.col("p").alias("p_old")), "id")
                 .agg(F.max(F.abs(F.col("p") - F.col("p_old")) / F.col("p"))).first()[0])
        p = nxt
        work.drop_older("ranks")
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
    total = p.agg(F.sum("p")).first()[0]
    return verts.join(p, "id").select(F.col("v").alias("user_id"), (F.col("p") / F.lit(total)).alias("rank"))
