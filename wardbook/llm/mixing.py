"""Mixing overlapping sources to target weights as a minimum-cost flow.

Documents are first summed by the set of sources they belong to. Capacity then flows from
these groups to the sources' quotas: a group's words are free the first time and cost
more with each repetition, so the flow repeats as little as it can. Within a group the
documents that are taken once more than the others come in a seeded order.

Only one total per group of sources reaches the driver.
"""

from __future__ import annotations

import heapq
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import saved

BUCKETS = 1 << 14
AROUND = 128  # documents on either side of where a group's remainder ends, of which those that fill it best are chosen


def word_count(text) -> F.Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: dict, weights=(1, 2, 3), most: int = 3) -> dict:
    """Target words per source: all words shared by weight, none above ``most`` times its own size.

    Sources are weighted in code-point order, null last. What a source cannot take is
    shared again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, cycle(weights)))
    targets, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not full:
            return {s: targets.get(s, left * weight[s] / total) for s in order}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def route(groups: dict[tuple, int], targets: dict, most: int = 3) -> dict[tuple, int]:
    """Words to take from each group of sources: maximum flow to the targets at the least repetition cost.

    Repetition k of a group's words costs k - 1, so the cost is convex. Shortest
    augmenting paths with potentials; arcs number groups x sources at most.
    """
    arcs, out = [], {}

    def arc(a, b, room, cost):
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(arcs))
            arcs.append([y, r, c])

    for g, words in groups.items():
        for k in range(most):
            arc("start", (g,), words, k)
        for s in g:
            arc((g,), ("source", s), most * words, 0)
    for s, target in targets.items():
        arc(("source", s), "end", round(target), 0)
    price = {n: 0 for n in out}
    while True:
        far, via, heap, tie = {"start": 0}, {}, [(0, 0, "start")], 0
        while heap:
            d, _, n = heapq.heappop(heap)
            if d > far[n]:
                continue
            for i in out.get(n, ()):
                to, room, cost = arcs[i]
                if room > 0 and (new := d + cost + price[n] - price[to]) < far.get(to, float("inf")):
                    far[to], via[to], tie = new, i, tie + 1
                    heapq.heappush(heap, (new, tie, to))
        if "end" not in far:
            break
        for n in price:
            price[n] += far.get(n, max(far.values()))
        path, n = [], "end"
        while n != "start":
            path.append(via[n])
            n = arcs[via[n] ^ 1][0]
        flow = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= flow
            arcs[i ^ 1][1] += flow
    return {g: sum(arcs[i ^ 1][1] for i in out["start"] if arcs[i][0] == (g,)) for g in groups}


def fill_gap(sizes: np.ndarray, gap: int, copies: int) -> np.ndarray:
    """How often to take each document so that their words come nearest to ``gap``; more than once only where that is needed.

    All are taken in order until few are left to choose from; among those around the edge, every sum of sizes is tried.
    """
    extra, upto = np.zeros(len(sizes), np.int64), np.cumsum(sizes)
    edge = int(np.searchsorted(upto, gap, "right"))
    first = max(0, edge - AROUND)
    extra[:first] = 1
    gap -= int(upto[first - 1]) if first else 0
    near = np.arange(first, min(len(sizes), edge + AROUND))
    items = np.tile(near[sizes[near] > 0], copies)
    # For each sum the item that reached it first, counted from 1. Sums farther above the gap than one document are of no use.
    last = np.full(gap + int(sizes[near].max(initial=0)) + 1, -1, np.int32)
    last[0] = 0
    for i, size in enumerate(sizes[items].tolist(), 1):
        if last[gap] >= 0:
            break
        last[size:][(last[size:] < 0) & (last[:-size] >= 0)] = i
    reached = np.flatnonzero(last >= 0)
    total = int(reached[np.argmin(np.abs(reached - gap))])
    while total:
        item = items[last[total] - 1]
        extra[item] += 1
        total -= int(sizes[item])
    return extra


def mix(documents: DataFrame, weights=(1, 2, 3), most: int = 3, seed: int = 7) -> DataFrame:
    """``documents`` plus source_size, target and taken.

    Needs doc_id, ``size`` (words) and ``sources``, the array of sources a document belongs
    to (its elements may be null). ``taken`` is the words the mix takes from the document,
    0 to ``most`` times its size and always whole repetitions. ``source_size`` and
    ``target`` are summed over the document's sources. Documents without words take 0, an
    empty table stays empty, repeated rows count each, and the same input and seed give
    the same mix. Columns named like the new ones are replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("source_size", "target", "taken").withColumns({
        "_group": F.to_json(F.array_sort(F.array_distinct("sources")), {"ignoreNullFields": "false"}),
        "_order": F.xxhash64(F.lit(seed), "doc_id")}).withColumn("_bucket", F.shiftrightunsigned("_order", 50))
    buckets = documents.groupBy("_group", "_bucket").agg(
        F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"), F.first("sources").alias("sources"))
    buckets = saved(buckets, "mix-buckets")
    totals = buckets.groupBy("_group").agg(F.sum("words"), F.first("sources")).collect()
    groups = {tuple(sorted(set(s or ()), key=lambda x: (x is None, x or ""))): (g, int(w or 0)) for g, w, s in totals}
    sizes: dict = {}
    for members, (_, words) in groups.items():
        for s in members:
            sizes[s] = sizes.get(s, 0) + words
    targets = share_targets(sizes, weights, most)
    taken = route({g: w for g, (_, w) in groups.items()}, targets, most)
    plan = spark.createDataFrame([(name, sum(sizes[s] for s in g), float(sum(targets[s] for s in g)),
                                   taken[g] // w if w else 0, taken[g] % w if w else 0, w) for g, (name, w) in groups.items()],
                                 "_group string, source_size long, target double, _times long, _rest long, _words long")
    # Documents well before the one where the remainder ends are taken once more; those around it fill the gap.
    seen = ("PARTITION BY _group ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING AND ")
    ranked = buckets.select("_group", "_bucket", F.expr(f"sum(words) OVER ({seen} CURRENT ROW)").alias("upto"),
                            F.expr(f"sum(docs) OVER ({seen} CURRENT ROW)").alias("count"), "words", "docs").join(plan, "_group")
    edge = ranked.where(F.col("upto") > F.col("_rest")).groupBy("_group").agg(F.min("count").alias("_at"))
    around = ranked.join(edge, "_group").where((F.col("count") > F.col("_at") - AROUND) & (F.col("count") - F.col("docs") < F.col("_at") + AROUND))
    cuts = {r["_group"]: r for r in around.groupBy("_group").agg(
        F.min("_bucket").alias("_from"), F.max("_bucket").alias("_until"), F.min(F.col("upto") - F.col("words")).alias("_base")).collect()}
    plan = spark.createDataFrame([(*r, *((c["_from"], c["_until"], r["_rest"] - c["_base"]) if (c := cuts.get(r["_group"])) else (BUCKETS, BUCKETS, 0)))
                                  for r in plan.collect()], plan.schema.add("_from", "long").add("_until", "long").add("_gap", "long"))
    # The plan has one row per group. Spark can't tell its size, and would shuffle every text to join it.
    found = documents.join(F.broadcast(plan), documents["_group"].eqNullSafe(plan["_group"])).drop(plan["_group"])
    at_edge = (F.col("_bucket") >= F.col("_from")) & (F.col("_bucket") <= F.col("_until"))
    more = F.when(F.col("_bucket") < F.col("_from"), 1).otherwise(0)
    sure = found.where(~at_edge).withColumn("taken", (F.col("_times") + more) * F.coalesce("size", F.lit(0)))

    def fill(rows: pa.Table) -> pa.Table:
        sizes, order = (rows[c].fill_null(0).to_numpy() for c in ("size", "_order"))
        if not len(sizes):
            return rows.append_column("taken", pa.array([], pa.int64()))
        times, gap, base = (rows[c][0].as_py() for c in ("_times", "_gap", "_rest"))
        by_seed = np.lexsort((sizes, order))
        extra = fill_gap(sizes[by_seed], gap, min(2, most - times))
        whole = rows["_words"][0].as_py() == sizes.sum()
        if whole and (left := abs(extra @ sizes[by_seed] - gap)):
            # A small group may come nearer if some of its documents are taken less often than all.
            other = fill_gap(sizes[by_seed], times * int(sizes.sum()) + base, most)
            if abs(other @ sizes[by_seed] - times * sizes.sum() - base) < left:
                extra = other - times
        taken = np.empty(len(sizes), np.int64)
        taken[by_seed] = (times + extra) * sizes[by_seed]
        return rows.append_column("taken", pa.array(taken))

    filled = found.where(at_edge).groupBy("_group").applyInArrow(fill, found.schema.add("taken", "long"))
    mixed = sure.select(*filled.columns).unionByName(filled)
    return mixed.select(*documents.drop("_group", "_order", "_bucket").columns, "source_size", "target", "taken")
