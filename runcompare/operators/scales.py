"""Common scales: how fast each host is, and how strong each algorithm is, when few were ever compared directly.

Both fit one number per name to all runs at once. Spark reduces the runs to one row per two names that met,
as a least-squares fit is reduced to its normal equations; only these rows reach the driver, which solves for
the numbers. Their count is the square of the names, so a fit is refused beyond ``LARGEST`` names.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runcompare.operators.ranking import ensure_checkpoint_dir

LARGEST = 2000


def _square(pairs: DataFrame, value: str) -> tuple[list[str], np.ndarray]:
    """Sorted names and the matrix of ``value`` from rows ``one, other, value``; each name meets itself."""
    found = pairs.where("one = other").select("one").limit(LARGEST + 1).collect()
    if len(found) > LARGEST:
        raise ValueError(f"more than {LARGEST} names to put on one scale")
    names = sorted(r.one for r in found)
    place = {name: i for i, name in enumerate(names)}
    table = pairs.select("one", "other", value).toPandas()
    matrix = np.zeros((len(names), len(names)))
    matrix[table["one"].map(place).to_numpy(int), table["other"].map(place).to_numpy(int)] = table[value]
    return names, matrix


def linked_groups(links: np.ndarray) -> np.ndarray:
    """The smallest index that each index reaches over the non-zero entries of a symmetric matrix."""
    group = np.arange(len(links))
    one, other = np.nonzero(links)
    while True:
        lower = group.copy()
        np.minimum.at(lower, one, group[other])
        if (lower == group).all():
            return group
        group = lower


def host_factors(runs: DataFrame) -> DataFrame:
    """``host, host_group, run_count, factor``: how many times faster than usual each host is on equal work.

    ``runs`` has ``case_id, algo, host`` and a finite ``y`` above 0, each run once. The logarithm of y is
    explained by an effect of case and algorithm and an effect of the host, by least squares. Hosts compare
    only when they are linked through work that both did; within each group of linked hosts, named by its
    smallest, the factors multiply to 1.
    """
    spark = runs.sparkSession
    ensure_checkpoint_dir(spark)
    share = runs.groupBy("case_id", "algo", "host").agg(F.count("*").alias("n"), F.sum(F.ln("y")).alias("s"))
    work = share.groupBy("case_id", "algo").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.collect_list(F.struct("host", "n", "s")).alias("hosts"))
    # Taking away the mean of each case and algorithm leaves equations of the hosts alone.
    met = (work.select("n", "s", "hosts", F.explode("hosts").alias("h"))
           .select("n", "s", "h", F.explode("hosts").alias("g")))
    own = F.col("h.host") == F.col("g.host")
    pairs = met.groupBy(F.col("h.host").alias("one"), F.col("g.host").alias("other")).agg(
        F.sum(F.col("h.n") * F.col("g.n") / F.col("n")).alias("shared"),
        F.sum(F.when(own, F.col("h.n"))).alias("run_count"),
        F.sum(F.when(own, F.col("h.s") - F.col("h.n") * F.col("s") / F.col("n"))).alias("above")).checkpoint()
    hosts, shared = _square(pairs, "shared")
    own_rows = {r.one: r for r in pairs.where("one = other").collect()}
    counts = np.array([own_rows[h].run_count for h in hosts], float)
    above = np.array([own_rows[h].above for h in hosts])
    group, effect = linked_groups(shared), np.zeros(len(hosts))
    for first in np.unique(group):
        members = np.flatnonzero(group == first)
        if len(members) > 1:
            equations = np.diag(counts[members]) - shared[np.ix_(members, members)]
            # The constant settles what the equations leave open: the effects sum to 0.
            effect[members] = np.linalg.solve(equations + np.trace(equations) / len(members) ** 2, above[members])
    return spark.createDataFrame(
        [(h, hosts[g], int(n), float(np.exp(e))) for h, g, n, e in zip(hosts, group, counts, effect)],
        "host string, host_group string, run_count long, factor double")


def strengths(wins: np.ndarray, matches: np.ndarray) -> np.ndarray:
    """Most likely strengths, where strength s beats strength t with probability s / (s + t).

    ``matches`` counts the matches of each two. Everyone also wins and loses once against a strength of 1,
    which ties the scale down and keeps a strength finite for those who never lost.
    """
    level = np.zeros(len(wins))
    while len(level):
        chance = (1 + np.tanh((level[:, None] - level) / 2)) / 2
        even = (1 + np.tanh(level / 2)) / 2
        slope = wins + 1 - (matches * chance).sum(axis=1) - 2 * even
        bend = matches * chance * chance.T
        curve = np.diag(bend.sum(axis=1) + 2 * even * (1 - even)) - bend
        step = np.linalg.solve(curve, slope)
        length = np.sqrt(2) * np.linalg.norm(step)
        if length < 1e-10:
            break
        # Steps shortened this way always come closer to the one best solution.
        level += step * np.log1p(length) / length
    return np.exp(level)


def ratings(runs: DataFrame) -> DataFrame:
    """``algo, strength, match_count, win_count``: all algorithms on one scale from their matches on each case.

    ``runs`` has ``case_id, algo, y`` without NULL. An algorithm enters a case with its highest y; every two
    algorithms there play a match, and equal values give each half a win.
    """
    spark = runs.sparkSession
    ensure_checkpoint_dir(spark)
    entries = runs.groupBy("case_id", "algo").agg(F.max("y").alias("y")).checkpoint()
    case = Window.partitionBy("case_id")
    lower = F.rank().over(case.orderBy("y")) - 1
    equal = F.count("*").over(Window.partitionBy("case_id", "y")) - 1
    scores = (entries.select("algo", (F.count("*").over(case) - 1).alias("matches"), (lower + equal / 2).alias("wins"))
              .groupBy("algo").agg(F.sum("matches").alias("match_count"), F.sum("wins").alias("win_count")))
    # Most cases were run by one of few sets of algorithms, so sets are counted before their pairs.
    sets = (entries.groupBy("case_id").agg(F.sort_array(F.collect_list("algo")).alias("met"))
            .groupBy("met").agg(F.count("*").alias("n")))
    pairs = (sets.select("n", "met", F.explode("met").alias("one")).select("n", "one", F.explode("met").alias("other"))
             .groupBy("one", "other").agg(F.sum("n").alias("n")).checkpoint())
    algos, matches = _square(pairs, "n")
    np.fill_diagonal(matches, 0)
    found = {r.algo: r for r in scores.collect()}
    level = strengths(np.array([found[a].win_count for a in algos], float), matches)
    return spark.createDataFrame(
        [(a, float(s), found[a].match_count, found[a].win_count) for a, s in zip(algos, level)],
        "algo string, strength double, match_count long, win_count double")
