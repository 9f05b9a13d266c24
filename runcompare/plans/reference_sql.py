"""Reference SQL for the jobs of :mod:`runcompare.plans.jobs`.

Each constant states, in plain SQL over the tables registered as views under
their own names, what the job of the same name returns. The SQL builds every
pair explicitly and loops nothing, so it is a straightforward statement of
the rules against which the distributed plans are tested. It is written for
DuckDB.
"""

from __future__ import annotations

_CUTS = "[10000, 100000, 1000000, 10000000]"
_SELECTION = "('adapt_v2', 'row_scalar', 'warp_merge', 'hyb_split', 'nnz_split')"

# Bound runs: roles, metric with NaN as NULL, failure as a boolean.
_RUNS = """
runs AS (
  SELECT run_id, batch_id, row_no, csr_mtx AS case_id, strategy AS algo, nnz AS x,
         CASE WHEN isnan(gflops_total_time) THEN NULL ELSE gflops_total_time END AS y,
         coalesce(CASE WHEN isnan(failed::DOUBLE) THEN NULL ELSE failed::DOUBLE END > 0, false) AS f,
         nnz_per_row, mid_calc_cost, mid_total_cost, failed AS raw_failed
  FROM perf_runs)"""

_SEGS = f"""
ext AS (SELECT min(nnz) AS lo, max(nnz) AS hi FROM perf_runs),
bvals AS (SELECT unnest(list_sort({_CUTS}::BIGINT[] ||
            CASE WHEN lo IS NULL THEN []::BIGINT[] ELSE [lo, hi + 1] END)) AS v FROM ext),
bpos AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS i FROM bvals),
segs AS (SELECT a.i AS seg_id, a.v AS xstart, c.v AS xend FROM bpos a JOIN bpos c ON c.i = a.i + 1)"""


def _pairs(a: str, b: str, use_flag: bool, name: str = "pairs", same: str = "") -> str:
    flag = "AND NOT ra.f AND NOT rb.f" if use_flag else ""
    return f"""
{name}_raw AS (
  SELECT ra.case_id, ra.x, ra.y AS y_a, rb.y AS y_b, ra.run_id AS run_a, rb.run_id AS run_b,
         ra.batch_id AS batch_a,
         CASE WHEN rb.y = 0 THEN (CASE WHEN ra.y > 0 THEN 'inf'::DOUBLE
                                      WHEN ra.y < 0 THEN '-inf'::DOUBLE END)
              ELSE ra.y / rb.y END AS s0
  FROM runs ra JOIN runs rb ON ra.case_id IS NOT DISTINCT FROM rb.case_id {same}
  WHERE ra.algo = '{a}' AND rb.algo = '{b}' {flag}),
{name} AS (SELECT case_id, x, y_a, y_b, CASE WHEN isnan(s0) THEN NULL ELSE s0 END AS speedup,
                  run_a, run_b, batch_a FROM {name}_raw)"""


def _segment_stats(use_flag: bool) -> str:
    return f"""WITH {_RUNS}, {_SEGS}, {_pairs('adapt_v2', 'row_scalar', use_flag)},
pseg AS (SELECT s.seg_id, p.* FROM pairs p JOIN segs s ON p.x >= s.xstart AND p.x < s.xend),
agg AS (SELECT seg_id, max(speedup) AS mx, min(speedup) AS mn,
               CASE WHEN isnan(avg(speedup)) THEN NULL ELSE avg(speedup) END AS mean,
               count(*) FILTER (WHERE speedup >= 1) AS beats, count(*) AS total
        FROM pseg GROUP BY seg_id)
SELECT s.seg_id, 'adapt_v2' AS alg1, 'row_scalar' AS alg2, s.xstart, s.xend,
       a.mx AS max_speedup, a.mn AS min_speedup, a.mean AS mean_speedup,
       coalesce(a.beats, 0) AS beat_count, coalesce(a.total, 0) AS total_count,
       CASE WHEN coalesce(a.total, 0) = 0 THEN 0.0 ELSE a.beats / a.total END AS beat_ratio
FROM segs s LEFT JOIN agg a USING (seg_id)"""


VALID_RUNS = """SELECT * FROM perf_runs
WHERE NOT coalesce(CASE WHEN isnan(failed::DOUBLE) THEN NULL ELSE failed::DOUBLE END > 0, false)"""

ALGORITHM_RUNS = "SELECT * FROM perf_runs WHERE strategy = 'adapt_v2'"

SELECTED_RUNS = f"SELECT * FROM perf_runs WHERE strategy IN {_SELECTION}"

RUNS_IN_RANGE = "SELECT * FROM perf_runs WHERE nnz >= 100000 AND nnz < 1000000"

BOUND_RUNS = f"""WITH {_RUNS}
SELECT run_id, batch_id, row_no, case_id, algo, x, y, f AS failed_run FROM runs"""

PERFORMANCE_SERIES = f"""WITH {_RUNS}
SELECT run_id, case_id, algo, x, y, nnz_per_row, mid_calc_cost, mid_total_cost
FROM runs WHERE algo IN {_SELECTION} AND NOT f"""

SIZE_EXTENT = """SELECT min(nnz) AS min_x, max(nnz) AS max_x, max(nnz) + 1 AS end_x FROM perf_runs"""

SEGMENT_BOUNDS = f"WITH {_SEGS} SELECT seg_id, xstart, xend FROM segs"

SEGMENT_ASSIGNMENT = f"""WITH {_SEGS}
SELECT r.run_id, r.batch_id, r.row_no, s.seg_id
FROM perf_runs r JOIN segs s ON r.nnz >= s.xstart AND r.nnz < s.xend"""

SPEEDUP_PAIRS = f"""WITH {_RUNS}, {_pairs('adapt_v2', 'row_scalar', True)}
SELECT case_id, x, y_a, y_b, speedup, run_a, run_b FROM pairs"""

SPEEDUP_PAIRS_NO_FLAG = f"""WITH {_RUNS}, {_pairs('adapt_v2', 'row_scalar', False)}
SELECT case_id, x, y_a, y_b, speedup, run_a, run_b FROM pairs"""

SPEEDUP_BAND = f"""WITH {_RUNS}, {_pairs('adapt_v2', 'row_scalar', True)}
SELECT case_id, x, speedup, run_a, run_b,
       CASE WHEN speedup = 0 THEN 1.0 WHEN speedup > 1 THEN speedup ELSE 1.0 END AS upper,
       CASE WHEN speedup = 0 THEN 1.0 WHEN speedup > 1 THEN 1.0 ELSE speedup END AS lower
FROM pairs"""

SPEEDUP_OUTLINE = f"""WITH {_RUNS}, {_pairs('adapt_v2', 'row_scalar', True)},
band AS (
  SELECT *, CASE WHEN speedup = 0 THEN 1.0 WHEN speedup > 1 THEN speedup ELSE 1.0 END AS upper,
            CASE WHEN speedup = 0 THEN 1.0 WHEN speedup > 1 THEN 1.0 ELSE speedup END AS lower,
            row_number() OVER (ORDER BY x ASC NULLS LAST, run_a, run_b) - 1 AS r,
            count(*) OVER () AS n
  FROM pairs)
SELECT r AS pos, 0 AS side, x, upper AS value, case_id, run_a, run_b FROM band
UNION ALL
SELECT 2 * n - 1 - r AS pos, 1 AS side, x, lower AS value, case_id, run_a, run_b FROM band"""

SPEEDUP_RANGE_SUMMARY = f"""WITH {_RUNS}, {_pairs('adapt_v2', 'row_scalar', True)},
p AS (SELECT * FROM pairs WHERE x >= 100000 AND x < 1000000)
SELECT 'adapt_v2' AS alg1, 'row_scalar' AS alg2, 100000 AS xstart, 1000000 AS xend,
       max(speedup) AS max_speedup, min(speedup) AS min_speedup,
       CASE WHEN isnan(avg(speedup)) THEN NULL ELSE avg(speedup) END AS mean_speedup,
       count(*) FILTER (WHERE speedup >= 1) AS beat_count, count(*) AS total_count,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE speedup >= 1)) / count(*) END AS beat_ratio
FROM p"""

SPEEDUP_SEGMENT_STATS = _segment_stats(True)

SPEEDUP_SEGMENT_STATS_NO_FLAG = _segment_stats(False)

HEAD_TO_HEAD_REPORT = _segment_stats(True)

ALL_PAIRS_SPEEDUP_STATS = f"""WITH {_RUNS}, {_SEGS},
ok AS (SELECT * FROM runs WHERE algo IS NOT NULL AND NOT f),
labels AS (SELECT DISTINCT algo FROM runs WHERE algo IS NOT NULL),
p0 AS (
  SELECT ra.algo AS alg1, rb.algo AS alg2, ra.x,
         CASE WHEN rb.y = 0 THEN (CASE WHEN ra.y > 0 THEN 'inf'::DOUBLE
                                      WHEN ra.y < 0 THEN '-inf'::DOUBLE END)
              ELSE ra.y / rb.y END AS s0
  FROM ok ra JOIN ok rb ON ra.case_id IS NOT DISTINCT FROM rb.case_id AND ra.algo <> rb.algo),
p AS (SELECT alg1, alg2, s.seg_id, CASE WHEN isnan(s0) THEN NULL ELSE s0 END AS speedup
      FROM p0 JOIN segs s ON p0.x >= s.xstart AND p0.x < s.xend),
agg AS (SELECT seg_id, alg1, alg2, max(speedup) AS mx, min(speedup) AS mn,
               CASE WHEN isnan(avg(speedup)) THEN NULL ELSE avg(speedup) END AS mean,
               count(*) FILTER (WHERE speedup >= 1) AS beats, count(*) AS total
        FROM p GROUP BY ALL)
SELECT s.seg_id, l1.algo AS alg1, l2.algo AS alg2, s.xstart, s.xend,
       a.mx AS max_speedup, a.mn AS min_speedup, a.mean AS mean_speedup,
       coalesce(a.beats, 0) AS beat_count, coalesce(a.total, 0) AS total_count,
       CASE WHEN coalesce(a.total, 0) = 0 THEN 0.0 ELSE a.beats / a.total END AS beat_ratio
FROM labels l1 JOIN labels l2 ON l1.algo <> l2.algo CROSS JOIN segs s
LEFT JOIN agg a ON a.seg_id = s.seg_id AND a.alg1 = l1.algo AND a.alg2 = l2.algo"""

SPEEDUP_STATS_BY_BATCH = f"""WITH {_RUNS},
{_pairs('adapt_v2', 'row_scalar', True, same='AND ra.batch_id = rb.batch_id')}
SELECT batch_a AS batch_id, max(speedup) AS max_speedup, min(speedup) AS min_speedup,
       CASE WHEN isnan(avg(speedup)) THEN NULL ELSE avg(speedup) END AS mean_speedup,
       count(*) FILTER (WHERE speedup >= 1) AS beat_count, count(*) AS total_count,
       (count(*) FILTER (WHERE speedup >= 1)) / count(*) AS beat_ratio
FROM pairs GROUP BY batch_a"""



def _stats_within(column: str) -> str:
    return f"""WITH k AS (SELECT *, date_trunc('month', recorded_at)::DATE AS month FROM perf_runs),
{_RUNS.replace("SELECT run_id", "SELECT host, month, run_id", 1).replace("FROM perf_runs", "FROM k")},
p AS (SELECT ra.{column}, CASE WHEN rb.y = 0 THEN (CASE WHEN ra.y > 0 THEN 'inf'::DOUBLE WHEN ra.y < 0 THEN '-inf'::DOUBLE END)
                          ELSE nullif(ra.y / rb.y, 'nan'::DOUBLE) END AS s
      FROM runs ra JOIN runs rb ON ra.case_id IS NOT DISTINCT FROM rb.case_id AND ra.{column} = rb.{column}
      WHERE ra.algo = 'adapt_v2' AND rb.algo = 'row_scalar' AND NOT ra.f AND NOT rb.f)
SELECT {column}, max(s) AS max_speedup, min(s) AS min_speedup, nullif(avg(s), 'nan'::DOUBLE) AS mean_speedup,
       quantile_disc(s, 0.5) AS median_speedup, count(*) FILTER (WHERE s >= 1) AS beat_count,
       count(*) AS total_count, (count(*) FILTER (WHERE s >= 1)) / count(*) AS beat_ratio
FROM p GROUP BY {column}"""


HOST_SPEEDUP_STATS = _stats_within("host")

SPEEDUP_TREND_BY_MONTH = _stats_within("month")

TOP_SPEEDUPS = f"""WITH {_RUNS}, {_SEGS}, {_pairs('adapt_v2', 'row_scalar', True)},
ranked AS (
  SELECT s.seg_id, p.case_id, p.x, p.speedup, p.run_a, p.run_b,
         row_number() OVER (PARTITION BY s.seg_id ORDER BY p.speedup DESC, p.run_a, p.run_b) AS rank
  FROM pairs p JOIN segs s ON p.x >= s.xstart AND p.x < s.xend
  WHERE p.speedup IS NOT NULL)
SELECT seg_id, rank, case_id, x, speedup, run_a, run_b FROM ranked WHERE rank <= 10"""


def _kept(select: str | None = _SELECTION, use_flag: bool = True) -> str:
    algo = f"r.algo IN {select}" if select else "r.algo IS NOT NULL"
    flag = "AND NOT r.f" if use_flag else ""
    return f"""
kept AS (SELECT s.seg_id, r.* FROM runs r JOIN segs s ON r.x >= s.xstart AND r.x < s.xend
         WHERE {algo} {flag} AND r.case_id IS NOT NULL)"""


_WIN = """
win AS (
  SELECT seg_id, case_id, y AS best_y, algo AS best_algorithm, run_id AS best_run FROM (
    SELECT *, row_number() OVER (PARTITION BY seg_id, case_id
                                 ORDER BY y DESC, batch_id, row_no) AS rk
    FROM kept WHERE y IS NOT NULL) WHERE rk = 1)"""


def _best(select: str | None = _SELECTION, use_flag: bool = True) -> str:
    return f"WITH {_RUNS}, {_SEGS}, {_kept(select, use_flag)}, {_WIN}"


BEST_PER_CASE = _best() + " SELECT seg_id, case_id, best_y, best_algorithm FROM win"

BEST_PER_CASE_NO_FLAG = (_best(use_flag=False)
                         + " SELECT seg_id, case_id, best_y, best_algorithm FROM win")


def _win_share(select: str | None = _SELECTION) -> str:
    return _best(select) + """,
c AS (SELECT seg_id, best_algorithm AS algo, count(*) AS best_count FROM win GROUP BY ALL),
t AS (SELECT seg_id, count(*) AS total_count FROM win GROUP BY seg_id)
SELECT c.seg_id, c.algo, s.xstart, s.xend, c.best_count, t.total_count,
       c.best_count / t.total_count AS best_ratio
FROM c JOIN t USING (seg_id) JOIN segs s USING (seg_id)"""


WIN_SHARE = _win_share()

WIN_SHARE_ALL_ALGORITHMS = _win_share(None)

BEST_OF_REPORT = _win_share()

PERFORMANCE_PROFILE = _best() + """,
a AS (SELECT seg_id, case_id, algo, max(y) AS y FROM kept GROUP BY ALL),
grid AS (SELECT win.*, s.algo, f.factor FROM win,
         (SELECT unnest(['adapt_v2', 'row_scalar', 'warp_merge', 'hyb_split', 'nnz_split']) AS algo) s,
         (SELECT unnest([1, 1.25, 1.5, 2, 4]::DOUBLE[]) AS factor) f)
SELECT g.seg_id, g.algo, g.factor,
       count(*) FILTER (WHERE a.y = g.best_y OR (a.y > 0 AND g.factor * a.y >= g.best_y)) AS within_count,
       count(*) AS total_count, within_count / count(*) AS within_ratio
FROM grid g LEFT JOIN a ON a.seg_id = g.seg_id AND a.case_id = g.case_id AND a.algo = g.algo
GROUP BY g.seg_id, g.algo, g.factor"""

WIN_COUNTS = (_best() + " SELECT seg_id, best_algorithm AS algo, count(*) AS best_count "
              "FROM win GROUP BY ALL")

WIN_COUNTS_TOTAL = (_best() + " SELECT best_algorithm AS algo, count(*) AS best_count "
                    "FROM win GROUP BY ALL")

CASE_COVERAGE = f"""WITH {_RUNS}, {_SEGS}, {_kept()},
pc AS (SELECT seg_id, case_id, count(*) AS n FROM kept GROUP BY ALL),
ps AS (SELECT seg_id, count(*) AS case_count, count(*) FILTER (WHERE n <> 5) AS incomplete_count
       FROM pc GROUP BY seg_id)
SELECT s.seg_id, s.xstart, s.xend, coalesce(ps.case_count, 0) AS case_count,
       coalesce(ps.incomplete_count, 0) AS incomplete_count
FROM segs s LEFT JOIN ps USING (seg_id)"""

MISSING_RUNS_PER_CASE = f"""WITH {_RUNS}, {_SEGS}, {_kept()},
pc AS (SELECT seg_id, case_id, count(*) AS run_count, list(DISTINCT algo) AS have
       FROM kept GROUP BY ALL),
m AS (SELECT seg_id, case_id, run_count,
             list_sort(list_filter(['adapt_v2', 'hyb_split', 'nnz_split', 'row_scalar', 'warp_merge'],
                                   lambda l: NOT list_contains(have, l))) AS missing FROM pc)
SELECT * FROM m WHERE len(missing) > 0"""

VIRTUAL_BEST_SPEEDUP = _best() + """,
base AS (SELECT seg_id, case_id, max(y) AS base_y FROM kept
         WHERE algo = 'row_scalar' AND y IS NOT NULL GROUP BY ALL),
o AS (SELECT w.seg_id,
             CASE WHEN b.base_y = 0 THEN (CASE WHEN w.best_y > 0 THEN 'inf'::DOUBLE
                                              WHEN w.best_y < 0 THEN '-inf'::DOUBLE END)
                  ELSE w.best_y / b.base_y END AS s0
      FROM win w JOIN base b USING (seg_id, case_id)),
a AS (SELECT seg_id, count(*) AS case_count,
             max(CASE WHEN isnan(s0) THEN NULL ELSE s0 END) AS mx,
             min(CASE WHEN isnan(s0) THEN NULL ELSE s0 END) AS mn,
             avg(CASE WHEN isnan(s0) THEN NULL ELSE s0 END) AS mean FROM o GROUP BY seg_id)
SELECT s.seg_id, coalesce(a.case_count, 0) AS case_count, a.mx AS max_speedup,
       a.mn AS min_speedup, CASE WHEN isnan(a.mean) THEN NULL ELSE a.mean END AS mean_speedup
FROM segs s LEFT JOIN a USING (seg_id)"""

PERFORMANCE_STATS = f"""WITH {_RUNS}, {_SEGS}
SELECT s.seg_id, r.algo, count(*) AS run_count, count(r.y) AS y_count, max(r.y) AS max_y,
       min(r.y) AS min_y, CASE WHEN isnan(avg(r.y)) THEN NULL ELSE avg(r.y) END AS mean_y
FROM runs r JOIN segs s ON r.x >= s.xstart AND r.x < s.xend
WHERE r.algo IS NOT NULL AND NOT r.f GROUP BY ALL"""

FAILURE_RATE_BY_SEGMENT = f"""WITH {_RUNS}, {_SEGS}
SELECT s.seg_id, r.algo, count(*) AS run_count, count(*) FILTER (WHERE r.f) AS failed_count,
       count(*) FILTER (WHERE r.raw_failed IS NULL) AS unknown_count,
       (count(*) FILTER (WHERE r.f)) / count(*) AS failed_ratio
FROM runs r JOIN segs s ON r.x >= s.xstart AND r.x < s.xend
WHERE r.algo IS NOT NULL GROUP BY ALL"""

_ONCE = "once AS (SELECT DISTINCT ON (run_id) * FROM perf_runs)"

PERFORMANCE_REGRESSIONS = f"""WITH {_ONCE},
v AS (SELECT csr_mtx AS case_id, strategy AS algo, host, run_id, recorded_at, gflops_total_time AS y,
             row_number() OVER (PARTITION BY csr_mtx, strategy, host
                                ORDER BY recorded_at DESC, batch_id DESC, row_no DESC, run_id DESC) AS back
      FROM once WHERE csr_mtx IS NOT NULL AND strategy IS NOT NULL AND host IS NOT NULL AND coalesce(failed, 0) <= 0
        AND isfinite(gflops_total_time) AND gflops_total_time > 0),
e AS (SELECT case_id, algo, host, count(*) AS earlier_count, quantile_disc(y, 0.5) AS usual_y
      FROM v WHERE back > 1 GROUP BY ALL)
SELECT case_id, algo, host, run_id, recorded_at, y AS latest_y, earlier_count, usual_y, y / usual_y AS ratio
FROM v JOIN e USING (case_id, algo, host) WHERE back = 1 AND y / usual_y < 0.8"""

LATE_UPLOAD_REPORT = f"""WITH {_ONCE},
u AS (SELECT batch_id, quantile_disc(recorded_at, 0.5) AS usual_at FROM once GROUP BY batch_id),
r AS (SELECT o.*, u.usual_at, o.recorded_at < u.usual_at - INTERVAL 24 HOUR AS late FROM once o JOIN u USING (batch_id))
SELECT batch_id, host, usual_at, count(*) AS run_count, count(*) FILTER (WHERE late) AS late_count,
       min(recorded_at) FILTER (WHERE late) AS first_late, max(recorded_at) FILTER (WHERE late) AS last_late
FROM r GROUP BY batch_id, host, usual_at HAVING count(*) FILTER (WHERE late) > 0"""

DUPLICATE_RUNS = """WITH v AS (SELECT run_id, count(*) AS copies FROM perf_runs
                   GROUP BY run_id HAVING count(*) > 1),
d AS (SELECT run_id, count(*) AS variants FROM (SELECT DISTINCT * FROM perf_runs) GROUP BY run_id)
SELECT v.run_id, v.copies, d.variants = 1 AS identical FROM v JOIN d USING (run_id)"""

CASE_SIZE_CONFLICTS = """SELECT csr_mtx AS case_id, count(DISTINCT nnz) AS size_count,
       min(nnz) AS min_x, max(nnz) AS max_x, count(*) AS run_count
FROM perf_runs WHERE csr_mtx IS NOT NULL AND nnz IS NOT NULL
GROUP BY csr_mtx HAVING count(DISTINCT nnz) >= 2"""

DISTINCT_ALGORITHMS = "SELECT DISTINCT strategy AS algo FROM perf_runs WHERE strategy IS NOT NULL"

ALGORITHM_LIST = """SELECT row_number() OVER (ORDER BY algo) AS rank, algo FROM (
  SELECT DISTINCT strategy AS algo FROM perf_runs WHERE strategy IS NOT NULL
  ORDER BY algo LIMIT 32)"""

GFLOPS_MODEL = """WITH r AS (
  SELECT strategy AS algo, ln(nnz::DOUBLE) AS u, ln(nnz_per_row) AS v, ln(gflops_total_time) AS z
  FROM perf_runs
  WHERE strategy IS NOT NULL
    AND NOT coalesce(CASE WHEN isnan(failed::DOUBLE) THEN NULL ELSE failed::DOUBLE END > 0, false)
    AND nnz > 0 AND nnz_per_row > 0 AND nnz_per_row < 'inf'::DOUBLE
    AND gflops_total_time > 0 AND gflops_total_time < 'inf'::DOUBLE),
m AS (SELECT algo, count(*) AS n, avg(u) AS mu, avg(v) AS mv, avg(z) AS mz FROM r GROUP BY algo),
s AS (SELECT algo, n, mu, mv, mz,
             sum((u - mu) * (u - mu)) AS suu, sum((v - mv) * (v - mv)) AS svv,
             sum((u - mu) * (v - mv)) AS suv, sum((u - mu) * (z - mz)) AS suz,
             sum((v - mv) * (z - mz)) AS svz, sum((z - mz) * (z - mz)) AS szz
      FROM r JOIN m USING (algo) GROUP BY ALL),
d AS (SELECT *, suu * svv - suv * suv AS det FROM s),
c AS (SELECT *, (suz * svv - svz * suv) / det AS c1, (svz * suu - suz * suv) / det AS c2
      FROM d WHERE n >= 3 AND det > 1e-10 * suu * svv)
SELECT algo, n, mz - c1 * mu - c2 * mv AS c0, c1, c2,
       CASE WHEN szz > 0 THEN 1 - (szz - c1 * suz - c2 * svz) / szz END AS r2 FROM c"""


SPEEDUP_SIGNIFICANCE = f"""WITH {_RUNS}, {_SEGS},
once AS (SELECT DISTINCT run_id, case_id, algo, x, y FROM runs
         WHERE NOT f AND case_id IS NOT NULL AND algo IN {_SELECTION} AND y > 0 AND y < 'inf'::DOUBLE),
usual AS (SELECT seg_id, xstart, xend, case_id, algo, quantile_disc(y, 0.5) AS y
          FROM once JOIN segs ON x >= xstart AND x < xend GROUP BY ALL),
pairs AS (SELECT a.seg_id, a.algo AS alg1, b.algo AS alg2, a.xstart, a.xend, a.y > b.y AS won,
                 greatest(a.y, b.y) / least(a.y, b.y) AS q
          FROM usual a JOIN usual b ON a.seg_id = b.seg_id AND a.case_id = b.case_id AND a.algo < b.algo AND a.y <> b.y),
equal AS (SELECT seg_id, alg1, alg2, xstart, xend, q, count(*)::DOUBLE AS t, count(*) FILTER (won) AS wins
          FROM pairs GROUP BY ALL),
ranked AS (SELECT *, sum(t) OVER (PARTITION BY seg_id, alg1, alg2 ORDER BY q) - (t - 1) / 2 AS r FROM equal),
total AS (SELECT seg_id, alg1, alg2, xstart, xend, sum(t) AS n, sum(wins) AS wins, sum(wins * r) AS ranks,
                 sum(t * t * t - t) AS ties FROM ranked GROUP BY ALL)
SELECT seg_id, alg1, alg2, xstart, xend, n::BIGINT AS case_count, wins::BIGINT AS win_count, ranks AS rank_sum,
       (ranks - n * (n + 1) / 4) / sqrt(n * (n + 1) * (2 * n + 1) / 24 - ties / 48) AS z FROM total"""


def by_job() -> dict[str, str]:
    """Reference SQL keyed by the job it describes."""
    names = {
        "valid_runs": VALID_RUNS, "algorithm_runs": ALGORITHM_RUNS,
        "selected_runs": SELECTED_RUNS, "runs_in_range": RUNS_IN_RANGE,
        "bound_runs": BOUND_RUNS, "performance_series": PERFORMANCE_SERIES,
        "size_extent_job": SIZE_EXTENT, "segment_bounds": SEGMENT_BOUNDS,
        "segment_assignment": SEGMENT_ASSIGNMENT, "speedup_pairs": SPEEDUP_PAIRS,
        "speedup_pairs_no_flag": SPEEDUP_PAIRS_NO_FLAG, "speedup_band": SPEEDUP_BAND,
        "speedup_outline": SPEEDUP_OUTLINE, "speedup_range_summary": SPEEDUP_RANGE_SUMMARY,
        "speedup_segment_stats": SPEEDUP_SEGMENT_STATS,
        "speedup_segment_stats_no_flag": SPEEDUP_SEGMENT_STATS_NO_FLAG,
        "head_to_head_report": HEAD_TO_HEAD_REPORT,
        "all_pairs_speedup_stats": ALL_PAIRS_SPEEDUP_STATS,
        "speedup_stats_by_batch": SPEEDUP_STATS_BY_BATCH, "top_speedups": TOP_SPEEDUPS,
        "best_per_case": BEST_PER_CASE, "best_per_case_no_flag": BEST_PER_CASE_NO_FLAG,
        "win_share": WIN_SHARE, "win_share_all_algorithms": WIN_SHARE_ALL_ALGORITHMS,
        "best_of_report": BEST_OF_REPORT, "win_counts": WIN_COUNTS,
        "win_counts_total": WIN_COUNTS_TOTAL, "case_coverage": CASE_COVERAGE,
        "missing_runs_per_case": MISSING_RUNS_PER_CASE,
        "virtual_best_speedup": VIRTUAL_BEST_SPEEDUP, "performance_stats": PERFORMANCE_STATS,
        "failure_rate_by_segment": FAILURE_RATE_BY_SEGMENT, "duplicate_runs": DUPLICATE_RUNS,
        "case_size_conflicts": CASE_SIZE_CONFLICTS,
        "distinct_algorithms_job": DISTINCT_ALGORITHMS, "algorithm_list": ALGORITHM_LIST,
        "gflops_model": GFLOPS_MODEL, "host_speedup_stats": HOST_SPEEDUP_STATS,
        "speedup_trend_by_month": SPEEDUP_TREND_BY_MONTH, "performance_profile": PERFORMANCE_PROFILE,
        "performance_regressions": PERFORMANCE_REGRESSIONS, "late_upload_report": LATE_UPLOAD_REPORT,
        "speedup_significance": SPEEDUP_SIGNIFICANCE,
    }
    return names
