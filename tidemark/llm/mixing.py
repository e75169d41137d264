"""Mix overlapping sources to target weights by a min-cost flow over membership patterns.

Documents that belong to the same set of sources are one pattern. The flow routes the
patterns' words to the sources' targets; a first reading of a text costs nothing and each
further one more, so texts repeat only where a target cannot be met otherwise. Only sums
per pattern reach the driver. Documents are then taken in the order of a seeded hash.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.text import WORD, written

BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float,
                   max_repeats: int) -> dict[str | None, float]:
    """Words wanted per source: ``share`` of all words, by weights dealt out in code point order, null last.

    No target exceeds ``max_repeats`` times its source; what is above is dealt anew by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    limit = {s: float(max_repeats * sizes[s]) for s in order}
    open_, target, left = list(order), {}, share * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > limit[s]]
        if not full:
            target |= {s: weight[s] * unit for s in open_}
            break
        for s in full:
            target[s] = limit[s]
            left -= limit[s]
            open_.remove(s)
    return target


def route(capacity: dict[str, int], members: dict[str, Sequence], target: dict, max_repeats: int) -> dict[str, int]:
    """Words to take of each pattern: a flow of least cost that fills the targets as far as possible.

    Every further reading costs more than the one before, the same for all patterns. Shortest
    paths therefore use up all first readings before any second one, so the flow grows in that
    many phases, each by augmenting paths that may reroute what earlier ones sent.
    """
    sent: dict[tuple, int] = {}
    users: dict = {}
    room = {s: round(t) for s, t in target.items()}
    taken = dict.fromkeys(capacity, 0)
    for readings in range(1, max_repeats + 1):
        for start in sorted(capacity):
            while (free := readings * capacity[start] - taken[start]) > 0:
                came: dict = {("p", start): None}
                queue, end = deque([("p", start)]), None
                while queue and end is None:
                    kind, x = queue.popleft()
                    if kind == "p":
                        for s in members[x]:
                            if ("s", s) not in came:
                                came["s", s] = ("p", x)
                                if room[s] > 0:
                                    end = ("s", s)
                                    break
                                queue.append(("s", s))
                    else:
                        for p in users.get(x, ()):
                            if sent[p, x] > 0 and ("p", p) not in came:
                                came["p", p] = ("s", x)
                                queue.append(("p", p))
                if end is None:
                    break
                path, at = [], end
                while at is not None:
                    path.append(at)
                    at = came[at]
                path.reverse()
                steps = list(zip(path, path[1:]))
                amount = min([free, room[end[1]], *(sent[b[1], a[1]] for a, b in steps if a[0] == "s")])
                for a, b in steps:
                    if a[0] == "p":
                        sent[a[1], b[1]] = sent.get((a[1], b[1]), 0) + amount
                        users.setdefault(b[1], set()).add(a[1])
                    else:
                        sent[b[1], a[1]] -= amount
                room[end[1]] -= amount
                taken[start] += amount
    return taken


def mix(spark: SparkSession, docs: DataFrame, sources: Column, text: str = "text", key: str = "doc_id",
        weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with how many ``copies`` (0 to ``max_repeats``) the mix takes.

    ``sources`` is an array column naming the sources a document belongs to, null allowed as a
    name. Further columns: ``size`` (words), ``first_source``, ``source_size`` and ``target`` (those of
    the first source). Words taken of a pattern differ from its flow by at most half a document.
    A null or null-source text counts like any other; empty texts are taken as often as their
    neighbours in hash order, which changes no sum; an empty table gives an empty one.
    """
    def prepared(row: DataFrame) -> DataFrame:
        named = F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string")))))
        return row.select(F.struct("*").alias("row"), word_count(F.col(text)).alias("size"), named.alias("named"),
                          F.to_json(F.struct(named.alias("s"))).alias("pattern"),
                          F.xxhash64(F.lit(seed), F.col(key), F.xxhash64(F.col(text))).alias("draw"))

    bucket = F.pmod(F.col("draw"), F.lit(BUCKETS)).cast("int")
    rows = prepared(docs)
    sums = written(spark, rows.groupBy("pattern", bucket.alias("bucket")).agg(
        F.first("named").alias("named"), F.sum("size").alias("size")), "mix-sums")
    patterns = sums.groupBy("pattern").agg(F.first("named").alias("named"), F.sum("size").alias("size")).collect()
    members = {p["pattern"]: p["named"] for p in patterns}
    capacity = {p["pattern"]: p["size"] for p in patterns}
    sizes: dict[str | None, int] = {}
    for p, names in members.items():
        for s in names:
            sizes[s] = sizes.get(s, 0) + capacity[p]
    target = source_targets(sizes, weights, share * sum(capacity.values()) / max(1, sum(sizes.values())), max_repeats)
    taken = route(capacity, members, target, max_repeats)

    def parts(p: str) -> tuple[int, int]:
        """Readings that all documents of the pattern get, and the words still wanted beyond them."""
        full = min(taken[p] // capacity[p], max_repeats) if capacity[p] else 0
        return full, taken[p] - full * capacity[p]

    plan_type = ("pattern string, full int, wanted long, first_source string, source_size long, target double")
    plan = [(p, *parts(p), members[p][0], sizes[members[p][0]], float(target[members[p][0]])) for p in sorted(members)]
    plans = spark.createDataFrame(plan, plan_type)
    order = Window.partitionBy("pattern").orderBy("bucket")
    edge = (sums.join(F.broadcast(plans), "pattern")
            .withColumn("before", F.sum("size").over(order) - F.col("size"))
            .where("before < wanted and before + size >= wanted")
            .select("pattern", F.col("bucket").alias("edge"), "before").collect())
    edges = {e["pattern"]: (e["edge"], e["before"]) for e in edge}
    plans = F.broadcast(spark.createDataFrame([(*p, *edges.get(p[0], (-1, 0))) for p in plan],
                                              plan_type + ", edge int, before long"))

    dealt = rows.join(plans, "pattern").withColumn("bucket", bucket)
    out = ["row", "size", "first_source", "source_size", "target"]
    whole = dealt.where("bucket <> edge").select(*out, (F.col("full") + (F.col("bucket") < F.col("edge")).cast("int")).alias("copies"))
    # One bucket per pattern is cut inside: the running sum decides there, document by document.
    running = F.sum("size").over(Window.partitionBy("pattern").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, 0))
    cut = dealt.where("bucket = edge").withColumn("upto", F.col("before") + running).select(
        *out, (F.col("full") + (F.col("upto") - F.col("size") / 2 <= F.col("wanted")).cast("int")).alias("copies"))
    return whole.unionAll(cut)
