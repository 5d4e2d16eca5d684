"""Reference SQL in DuckDB's dialect: what each query returns, stated over
the input tables registered as views under their names.

The statements share a few building blocks (the token rule, the ranking
rounds unrolled as chained CTEs, the timer-file rules), composed below into
one constant per query.
"""

from __future__ import annotations

# Whitespace as Python's str.isspace defines it, in RE2 syntax.
WS = r"[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
HOST_RX = r"^<[A-Za-z][A-Za-z0-9+.\-]*://([^/>]*)"
DIGITS = r"[0-9](?:_?[0-9])*"
NUMBER_RX = (r"^[+-]?(?:(?:" + DIGITS + r")(?:\.(?:" + DIGITS + r")?)?|\." + DIGITS + r")(?:[eE][+-]?"
             + DIGITS + r")?$|^[+-]?(?i:inf|infinity|nan)$")
TIMER_RX = r"^([^/]*)/([^/]*)/([^/]*)/timer/timer-([0-9]+)workers/(.+)$"


def _host(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{HOST_RX}') AND suffix({col}, '>') "
            f"THEN lower(regexp_extract({col}, '{HOST_RX}', 1)) END")


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def _number(col: str) -> str:
    s = _strip(col)
    return f"CASE WHEN regexp_matches({s}, '{NUMBER_RX}') THEN TRY_CAST(replace({s}, '_', '') AS DOUBLE) END"


EDGES = f"""tok AS (SELECT line_no, value, regexp_split_to_array(value, '{WS}+') AS tk FROM link_lines),
edges AS (SELECT line_no, value, tk[1] AS src, tk[2] AS predicate, tk[3] AS dst FROM tok)"""


def _rank_ctes(rounds: int, dedup: bool, edges: str = "edges", prefix: str = "") -> str:
    pairs = f"SELECT DISTINCT src, dst FROM {edges}" if dedup else f"SELECT src, dst FROM {edges}"
    ctes = [f"{prefix}e AS ({pairs})",
            f"{prefix}w AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM {prefix}e)",
            f"{prefix}r0 AS (SELECT DISTINCT src AS url, CAST(1.0 AS DOUBLE) AS rank FROM {prefix}e)"]
    for k in range(1, rounds + 1):
        ctes.append(
            f"{prefix}r{k} AS (SELECT dst AS url, sum(rank / deg) * CAST(0.85 AS DOUBLE) + CAST(0.15 AS DOUBLE) "
            f"AS rank FROM {prefix}w JOIN {prefix}r{k - 1} ON src = url GROUP BY dst)")
    return ",\n".join(ctes)


def _ranks(dedup: bool) -> str:
    return f"WITH {EDGES},\n{_rank_ctes(10, dedup)}\nSELECT url, rank FROM r10"


RANK_LINKS_SET = _ranks(True)
RANK_LINKS_BAG = _ranks(False)

PARSE_LINK_EDGES = f"WITH {EDGES}\nSELECT line_no, src, dst FROM edges"

DISTINCT_LINK_EDGES = f"WITH {EDGES}\nSELECT src, dst, count(*) AS copies FROM edges GROUP BY src, dst"

LINK_ADJACENCY = f"""WITH {EDGES}
SELECT src, list_sort(list(dst)) AS links, count(*) AS out_degree, count(DISTINCT dst) AS distinct_out_degree
FROM edges GROUP BY src"""

OUT_DEGREES = f"""WITH {EDGES}
SELECT src, count(*) AS out_degree, count(DISTINCT dst) AS distinct_out_degree FROM edges GROUP BY src"""

IN_DEGREES = f"""WITH {EDGES}
SELECT dst, count(*) AS in_degree, count(DISTINCT src) AS distinct_in_degree FROM edges GROUP BY dst"""

DEGREE_DISTRIBUTION = f"""WITH {EDGES},
o AS (SELECT src, count(*) AS degree FROM edges GROUP BY src),
i AS (SELECT dst, count(*) AS degree FROM edges GROUP BY dst)
SELECT 'out' AS direction, degree, count(*) AS pages FROM o GROUP BY degree
UNION ALL
SELECT 'in' AS direction, degree, count(*) AS pages FROM i GROUP BY degree"""

DUPLICATE_LINKS = f"""WITH {EDGES}
SELECT src, dst, count(*) AS copies, count(DISTINCT value) AS exact_copies
FROM edges GROUP BY src, dst HAVING count(*) >= 2"""

SELF_LOOP_LINKS = f"""WITH {EDGES}
SELECT src AS url, count(*) FILTER (WHERE src = dst) AS loop_lines, count(*) AS out_degree
FROM edges GROUP BY src HAVING count(*) FILTER (WHERE src = dst) > 0"""

UNREFERENCED_SOURCES = f"""WITH {EDGES}
SELECT src AS url, count(*) AS out_degree, count(DISTINCT dst) AS distinct_targets
FROM edges WHERE src NOT IN (SELECT dst FROM edges) GROUP BY src"""

HOST_LINK_MATRIX = f"""WITH {EDGES}
SELECT {_host('src')} AS src_host, {_host('dst')} AS dst_host, count(*) AS lines,
       count(DISTINCT (src, dst)) AS distinct_pairs
FROM edges GROUP BY ALL"""

HUB_PAGES = f"""WITH {EDGES},
p AS (SELECT DISTINCT src, dst FROM edges),
n AS (SELECT count(*) AS total FROM p)
SELECT dst AS url, count(*) AS in_links, count(*) / any_value(n.total) AS share_of_links
FROM p, n GROUP BY dst HAVING count(*) >= 0.01 * any_value(n.total)"""

PREDICATE_COUNTS = f"""WITH {EDGES}
SELECT predicate, count(*) AS lines, count(DISTINCT (src, dst)) AS distinct_pairs FROM edges GROUP BY predicate"""

INITIAL_RANKS = f"WITH {EDGES}\nSELECT DISTINCT src AS url, CAST(1.0 AS DOUBLE) AS rank FROM edges"

FIRST_ROUND_CONTRIBUTIONS = f"""WITH {EDGES}
SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS contrib FROM edges"""

_KINDS = f"""tok AS (SELECT line_no, value, regexp_split_to_array(value, '{WS}+') AS tk FROM link_lines),
k AS (SELECT line_no, value, len(tk) AS n, tk[1] AS t0, tk[3] AS t2 FROM tok),
kinds AS (SELECT line_no, value, CAST(n AS INTEGER) AS tokens,
  CASE WHEN n < 3 THEN 'short'
       WHEN regexp_extract(value, '^{WS}*(.)', 1) = '#' THEN 'comment'
       WHEN regexp_matches(value, '^{WS}') THEN 'shifted'
       WHEN starts_with(t2, '"') THEN 'literal'
       WHEN starts_with(t0, '<') AND suffix(t0, '>') AND starts_with(t2, '<') AND suffix(t2, '>') THEN 'iri'
       ELSE 'other' END AS kind,
  CASE WHEN n >= 3 THEN t0 END AS src, CASE WHEN n >= 3 THEN t2 END AS dst FROM k)"""

LINE_QUALITY = f"WITH {_KINDS}\nSELECT line_no, tokens, kind, src, dst FROM kinds"

LINE_QUALITY_SUMMARY = f"""WITH {_KINDS},
all_kinds AS (SELECT * FROM (VALUES ('short'), ('comment'), ('shifted'), ('literal'), ('iri'), ('other')) v(kind))
SELECT a.kind, count(c.line_no) AS lines, count(DISTINCT c.value) AS distinct_values
FROM all_kinds a LEFT JOIN kinds c ON a.kind = c.kind GROUP BY a.kind"""

RANK_MODE_DIFF = f"""WITH {EDGES},
{_rank_ctes(10, False, prefix='b')},
{_rank_ctes(10, True, prefix='s')}
SELECT coalesce(b.url, s.url) AS url, b.rank AS rank_bag, s.rank AS rank_set, b.rank - s.rank AS diff
FROM br10 b FULL OUTER JOIN sr10 s ON b.url = s.url"""

_TRACE = " UNION ALL ".join(f"SELECT {k} AS round, url, rank FROM r{k}" for k in range(11))

RANK_TRACE = f"""WITH {EDGES},
{_rank_ctes(10, True)}
SELECT CAST(round AS INTEGER) AS round, url, rank FROM ({_TRACE})"""

_PAIRS = f"""trace AS (SELECT CAST(round AS INTEGER) AS round, url, rank FROM ({_TRACE})),
pairs AS (SELECT coalesce(c.round, p.round + 1) AS round, c.rank AS cur, p.rank AS prev
          FROM trace c FULL OUTER JOIN trace p ON c.url = p.url AND c.round = p.round + 1)"""

RANK_ROUND_DELTAS = f"""WITH {EDGES},
{_rank_ctes(10, True)},
{_PAIRS}
SELECT CAST(round AS INTEGER) AS round, count(cur) AS pages, sum(cur) AS total_rank,
       sum(abs(coalesce(cur, 0) - coalesce(prev, 0))) AS l1_change,
       max(abs(coalesce(cur, 0) - coalesce(prev, 0))) AS max_change
FROM pairs WHERE round BETWEEN 1 AND 10 GROUP BY round"""

VERTEX_SURVIVAL = f"""WITH {EDGES},
{_rank_ctes(10, True)},
{_PAIRS}
SELECT CAST(round AS INTEGER) AS round, count(cur) AS pages,
       count(*) FILTER (WHERE round > 0 AND cur IS NULL) AS dropped,
       count(*) FILTER (WHERE round > 0 AND prev IS NULL) AS gained
FROM pairs WHERE round BETWEEN 0 AND 10 GROUP BY round"""

TOP_RANKED_PAGES = f"""WITH {EDGES},
{_rank_ctes(10, True)}
SELECT CAST(row_number() OVER (ORDER BY rank DESC, url) AS INTEGER) AS position, url, rank
FROM r10 ORDER BY rank DESC, url LIMIT 100"""

RANK_HISTOGRAM = f"""WITH {EDGES},
{_rank_ctes(10, True)},
b AS (SELECT * FROM (VALUES (0.0, 0.5), (0.5, 1.0), (1.0, 2.0), (2.0, 5.0), (5.0, 10.0), (10.0, 100.0),
                            (100.0, NULL)) v(lo, hi))
SELECT CAST(b.lo AS DOUBLE) AS bucket_low, CAST(b.hi AS DOUBLE) AS bucket_high, count(r.url) AS pages,
       coalesce(sum(r.rank), 0.0) AS rank_sum
FROM b LEFT JOIN r10 r ON r.rank >= b.lo AND (b.hi IS NULL OR r.rank < b.hi) GROUP BY b.lo, b.hi"""

RANK_TOTAL_CHECK = f"""WITH {EDGES},
{_rank_ctes(10, False, prefix='b')},
{_rank_ctes(10, True, prefix='s')},
closed AS (SELECT count(*) AS n FROM (SELECT src FROM edges INTERSECT SELECT dst FROM edges))
SELECT 'bag' AS mode, count(*) AS pages, sum(rank) AS total_rank, min(rank) AS min_rank, max(rank) AS max_rank,
       any_value(closed.n) AS closed_pages FROM br10, closed
UNION ALL
SELECT 'set', count(*), sum(rank), min(rank), max(rank), any_value(closed.n) FROM sr10, closed"""

RANK_BY_HOST = f"""WITH {EDGES},
{_rank_ctes(10, True)}
SELECT {_host('url')} AS host, count(*) AS pages, sum(rank) AS rank_sum, max(rank) AS max_rank
FROM r10 GROUP BY ALL"""

RANK_TOPK_PER_HOST = f"""WITH {EDGES},
{_rank_ctes(10, True)},
h AS (SELECT {_host('url')} AS host, url, rank FROM r10),
o AS (SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY rank DESC, url) AS INTEGER) AS position,
             url, rank FROM h)
SELECT host, position, url, rank FROM o WHERE position <= 10"""

DANGLING_PAGES = f"""WITH {EDGES},
{_rank_ctes(10, True)}
SELECT t.dst AS url, count(DISTINCT t.src) AS in_degree, any_value(r.rank) AS rank
FROM edges t LEFT JOIN r10 r ON r.url = t.dst
WHERE t.dst NOT IN (SELECT src FROM edges) GROUP BY t.dst"""

# The live feed -----------------------------------------------------------

FEED = f"""fd AS (SELECT DISTINCT ON (change_id) * FROM link_feed ORDER BY change_id),
ft AS (SELECT *, lower(trim(action)) AS na, regexp_split_to_array(line, '{WS}+') AS tk FROM fd),
valid AS (SELECT change_id, emitted_at, received_at, na AS action, tk[1] AS src, tk[3] AS dst FROM ft
          WHERE na IN ('add', 'remove') AND line IS NOT NULL AND len(tk) >= 3)"""

DECIDED = """decided AS (SELECT DISTINCT ON (src, dst) src, dst, emitted_at, change_id, action FROM valid
            ORDER BY src, dst, emitted_at DESC, change_id DESC)"""

STREAM_CHANGE_DEDUP = f"WITH {FEED}\nSELECT change_id, emitted_at, received_at, action, src, dst FROM valid"

STREAM_FEED_QUARANTINE = f"""WITH {FEED}
SELECT change_id,
       CASE WHEN na IS NULL OR na NOT IN ('add', 'remove') THEN 'action' ELSE 'line' END AS reason,
       action, line, received_at
FROM ft WHERE na IS NULL OR na NOT IN ('add', 'remove') OR line IS NULL OR len(tk) < 3"""

_LATENESS = "(epoch(received_at) - epoch(emitted_at))"

STREAM_LATE_CHANGES = f"""WITH {FEED}
SELECT change_id, emitted_at, received_at, {_LATENESS} AS lateness_s FROM valid WHERE {_LATENESS} > 3600"""

STREAM_INLINK_WINDOWS = f"""WITH {FEED}
SELECT dst, time_bucket(INTERVAL 1 HOUR, emitted_at) AS window_start,
       count(*) FILTER (WHERE action = 'add') AS adds, count(*) FILTER (WHERE action = 'remove') AS removes,
       count(*) FILTER (WHERE action = 'add') - count(*) FILTER (WHERE action = 'remove') AS net
FROM valid WHERE {_LATENESS} <= 3600 GROUP BY ALL"""

STREAM_TOP_TARGETS_HOURLY = f"""WITH {FEED},
c AS (SELECT time_bucket(INTERVAL 1 HOUR, emitted_at) AS window_start, dst, count(*) AS adds FROM valid
      WHERE action = 'add' AND {_LATENESS} <= 3600 GROUP BY ALL),
o AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY adds DESC, dst)
                                AS INTEGER) AS position, dst, adds FROM c)
SELECT * FROM o WHERE position <= 10"""

STREAM_LINK_UPSERT = f"""WITH {FEED},
{DECIDED}
SELECT src, dst, change_id, emitted_at FROM decided WHERE action = 'add'"""

STREAM_NEW_PAGES = f"""WITH {FEED},
{EDGES},
dump AS (SELECT src AS url FROM edges UNION SELECT dst FROM edges),
adds AS (SELECT src AS url, emitted_at, change_id FROM valid WHERE action = 'add'
         UNION ALL SELECT dst, emitted_at, change_id FROM valid WHERE action = 'add')
SELECT DISTINCT ON (url) url, change_id AS first_change_id, emitted_at AS first_emitted_at
FROM adds WHERE url NOT IN (SELECT url FROM dump) ORDER BY url, emitted_at, change_id"""

MERGE_FEED_INTO_EDGES = f"""WITH {FEED},
{DECIDED},
{EDGES},
base AS (SELECT DISTINCT src, dst FROM edges)
SELECT b.src, b.dst, CAST(NULL AS BIGINT) AS change_id FROM base b
WHERE NOT EXISTS (SELECT 1 FROM decided d WHERE d.src = b.src AND d.dst = b.dst)
UNION ALL
SELECT src, dst, change_id FROM decided WHERE action = 'add'"""

STREAM_RANK_REFRESH = f"""WITH {FEED},
{DECIDED},
{EDGES},
base AS (SELECT DISTINCT src, dst FROM edges),
cur AS (SELECT b.src, b.dst FROM base b
        WHERE NOT EXISTS (SELECT 1 FROM decided d WHERE d.src = b.src AND d.dst = b.dst)
        UNION ALL SELECT src, dst FROM decided WHERE action = 'add'),
{_rank_ctes(10, True, edges='cur')}
SELECT url, rank FROM r10"""

# Timer files ---------------------------------------------------------------

TIMERS = f"""ex AS (SELECT DISTINCT j.job, split_part(f.path, '/', 2) AS execution
       FROM run_files f JOIN (VALUES ('pagerankRDD'), ('pagerankDF')) j(job) ON starts_with(f.path, j.job)
       WHERE contains(f.path, 'execution-') AND contains(f.path, '/')),
cand AS (SELECT path, content, regexp_extract(path, '{TIMER_RX}', 1) AS job,
                regexp_extract(path, '{TIMER_RX}', 2) AS execution,
                regexp_extract(path, '{TIMER_RX}', 3) AS partitioner,
                regexp_extract(path, '{TIMER_RX}', 4) AS n
         FROM run_files WHERE regexp_matches(path, '{TIMER_RX}') AND contains(path, 'part-')),
chosen AS (SELECT DISTINCT ON (job, execution, partitioner, n) job, execution, partitioner,
                  CAST(n AS INTEGER) AS workers, path, content
           FROM cand WHERE job IN ('pagerankRDD', 'pagerankDF')
             AND partitioner IN ('url-partionner', 'no-url-partionner') AND n IN ('1', '2', '3', '4')
             AND (job, execution) IN (SELECT (job, execution) FROM ex)
           ORDER BY job, execution, partitioner, n, path DESC),
valued AS (SELECT *, {_number('content')} AS elapsed_s FROM chosen),
runs AS (SELECT job, execution, partitioner, workers, elapsed_s FROM valued WHERE elapsed_s IS NOT NULL),
means AS (SELECT job, partitioner, workers, avg(elapsed_s) AS mean_s, count(*) AS runs FROM runs GROUP BY ALL)"""

PARSE_TIMINGS = f"WITH {TIMERS}\nSELECT * FROM runs"
RUNTIME_REPORT = f"WITH {TIMERS}\nSELECT job, partitioner, workers, mean_s FROM means"
STREAM_RUNTIME_REPORT = f"WITH {TIMERS}\nSELECT job, partitioner, workers, mean_s, runs FROM means"

SCAN_TIMER_FILES = f"""SELECT path, regexp_extract(path, '{TIMER_RX}', 1) AS job,
       regexp_extract(path, '{TIMER_RX}', 2) AS execution, regexp_extract(path, '{TIMER_RX}', 3) AS partitioner,
       TRY_CAST(regexp_extract(path, '{TIMER_RX}', 4) AS INTEGER) AS workers, content
FROM run_files WHERE regexp_matches(path, '{TIMER_RX}') AND contains(regexp_extract(path, '{TIMER_RX}', 5), 'part-')"""

LAST_PART_FILES = f"""WITH s AS ({SCAN_TIMER_FILES})
SELECT DISTINCT ON (job, execution, partitioner, workers) job, execution, partitioner, workers, path, content
FROM s ORDER BY job, execution, partitioner, workers, path DESC"""

LIST_EXECUTIONS = f"""WITH {TIMERS}
SELECT job, execution, CAST(row_number() OVER (PARTITION BY job ORDER BY execution) AS INTEGER) AS position
FROM ex"""

_GRID = """grid AS (SELECT * FROM (VALUES ('pagerankRDD'), ('pagerankDF')) j(job),
       (VALUES ('url-partionner'), ('no-url-partionner')) l(partitioner),
       (VALUES (1), (2), (3), (4)) w(workers))"""

MISSING_TIMINGS = f"""WITH {TIMERS},
{_GRID}
SELECT job, partitioner, CAST(workers AS INTEGER) AS workers FROM grid
WHERE (job, partitioner, workers) NOT IN (SELECT (job, partitioner, workers) FROM runs)"""

MISSING_RUN_CELLS = f"""WITH {TIMERS},
{_GRID}
SELECT e.job, e.execution, g.partitioner, CAST(g.workers AS INTEGER) AS workers
FROM ex e JOIN (SELECT DISTINCT partitioner, workers FROM grid) g ON TRUE
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.job = e.job AND r.execution = e.execution
                  AND r.partitioner = g.partitioner AND r.workers = g.workers)"""

EXECUTION_SUMMARY = f"""WITH {TIMERS}
SELECT e.job, e.execution, count(r.elapsed_s) AS timed_cells, 8 - count(r.elapsed_s) AS missing_cells,
       coalesce(sum(r.elapsed_s), 0.0) AS total_s
FROM ex e LEFT JOIN runs r ON r.job = e.job AND r.execution = e.execution GROUP BY e.job, e.execution"""

TIMING_EXTENTS = f"""WITH {TIMERS}
SELECT j.job, CAST(coalesce(max(m.workers), 1) AS INTEGER) AS max_workers,
       coalesce(max(m.mean_s), 0.0) AS max_mean_s, count(m.job) > 0 AS has_data
FROM (VALUES ('pagerankRDD'), ('pagerankDF')) j(job) LEFT JOIN means m ON m.job = j.job GROUP BY j.job"""

SPEEDUP_REPORT = f"""WITH {TIMERS}
SELECT m.job, m.partitioner, m.workers, m.mean_s, b.mean_s / m.mean_s AS speedup,
       b.mean_s / m.mean_s / m.workers AS efficiency
FROM means m LEFT JOIN means b ON b.job = m.job AND b.partitioner = m.partitioner AND b.workers = 1"""

PARTITIONER_EFFECT = f"""WITH {TIMERS},
p AS (SELECT * FROM means WHERE partitioner = 'url-partionner'),
u AS (SELECT * FROM means WHERE partitioner = 'no-url-partionner')
SELECT coalesce(p.job, u.job) AS job, coalesce(p.workers, u.workers) AS workers, p.mean_s AS partitioned_s,
       u.mean_s AS unpartitioned_s, p.mean_s / u.mean_s AS ratio
FROM p FULL OUTER JOIN u ON p.job = u.job AND p.workers = u.workers"""

JOB_COMPARISON = f"""WITH {TIMERS},
r AS (SELECT * FROM means WHERE job = 'pagerankRDD'),
d AS (SELECT * FROM means WHERE job = 'pagerankDF')
SELECT coalesce(r.partitioner, d.partitioner) AS partitioner, coalesce(r.workers, d.workers) AS workers,
       r.mean_s AS rdd_mean_s, d.mean_s AS df_mean_s, d.mean_s / r.mean_s AS df_over_rdd
FROM r FULL OUTER JOIN d ON r.partitioner = d.partitioner AND r.workers = d.workers"""

TIMING_SPREAD = f"""WITH {TIMERS}
SELECT job, partitioner, workers, count(*) AS runs, min(elapsed_s) AS min_s, max(elapsed_s) AS max_s,
       avg(elapsed_s) AS mean_s, stddev_samp(elapsed_s) AS stddev_s
FROM runs GROUP BY ALL"""

INVALID_TIMER_FILES = f"""WITH {TIMERS}
SELECT path, job, execution, partitioner, workers,
       CASE WHEN content IS NULL THEN 'unreadable' WHEN {_strip('content')} = '' THEN 'empty'
            ELSE 'not_a_number' END AS reason
FROM valued WHERE elapsed_s IS NULL"""

TIMING_HISTORY_MERGE = f"""WITH {TIMERS},
stamped AS (SELECT v.job, v.execution, v.partitioner, v.workers, v.elapsed_s, f.updated_at
            FROM valued v JOIN run_files f ON f.path = v.path WHERE v.elapsed_s IS NOT NULL)
SELECT * FROM stamped"""

RUNTIME_SCALING_FIT = f"""WITH {TIMERS},
s AS (SELECT job, partitioner, count(*) AS n, count(DISTINCT workers) AS k, sum(1.0 / workers) AS sx,
             sum(elapsed_s) AS sy, sum(1.0 / workers / workers) AS sxx, sum(elapsed_s / workers) AS sxy
      FROM runs GROUP BY ALL HAVING count(DISTINCT workers) >= 2),
f AS (SELECT job, partitioner, n, (n * sxy - sx * sy) / (n * sxx - sx * sx) AS b, sx, sy FROM s),
g AS (SELECT job, partitioner, n, b, (sy - b * sx) / n AS a FROM f),
e AS (SELECT g.job, g.partitioner, sum(power(r.elapsed_s - g.a - g.b / r.workers, 2)) AS ss_res,
             sum(power(r.elapsed_s - m.my, 2)) AS ss_tot
      FROM g JOIN runs r USING (job, partitioner)
      JOIN (SELECT job, partitioner, avg(elapsed_s) AS my FROM runs GROUP BY ALL) m USING (job, partitioner)
      GROUP BY ALL)
SELECT g.job, g.partitioner, g.a, g.b, g.n AS runs,
       CASE WHEN e.ss_tot <> 0 THEN 1.0 - e.ss_res / e.ss_tot END AS r2
FROM g JOIN e USING (job, partitioner)"""

# Submissions ---------------------------------------------------------------

_INT_RX = f"^{WS}*[+-]?[0-9]+{WS}*$"


def _int(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{_INT_RX}') THEN TRY_CAST({_strip(col)} AS INTEGER) END"


SUBS = f"""sub AS (SELECT DISTINCT ON (submission_id) * FROM job_submissions ORDER BY submission_id),
chk AS (SELECT *, regexp_replace(script, '\\.py$', '') AS job, {_int('argv[2]')} AS it, {_int('argv[7]')} AS wk,
               lower(argv[8]) AS label FROM sub),
keys AS (SELECT submission_id, job, argv[6] AS execution, label AS partitioner,
                TRY_CAST(regexp_extract(argv[5], '^timer-([0-9]+)workers$', 1) AS INTEGER) AS workers,
                it AS iterations
         FROM chk WHERE len(argv) = 8 AND it IS NOT NULL AND wk IS NOT NULL)"""

VALIDATE_JOB_ARGUMENTS = f"""WITH {SUBS},
r AS (SELECT *, CASE WHEN len(argv) <> 8 THEN 'usage' WHEN it IS NULL THEN 'iterations'
                     WHEN wk IS NULL THEN 'workers' END AS reason FROM chk)
SELECT submission_id, job, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN it END AS iterations, CASE WHEN reason IS NULL THEN wk END AS workers,
       CASE WHEN reason IS NULL THEN label = 'url-partionner' END AS partitioned,
       CASE WHEN reason IS NULL THEN argv[6] END AS execution,
       CASE WHEN reason IS NULL THEN concat_ws('/', job, argv[6], label, argv[4]) END AS output_path,
       CASE WHEN reason IS NULL THEN concat_ws('/', job, argv[6], label, 'timer', argv[5]) END AS timer_path
FROM r"""

CLUSTER_WORKER_MISMATCH = f"""WITH {SUBS}
SELECT submission_id, cluster, TRY_CAST(regexp_extract(cluster, '-([0-9]+)w$', 1) AS INTEGER) AS cluster_workers,
       wk AS argv_workers
FROM chk WHERE len(argv) = 8 AND regexp_matches(cluster, '-[0-9]+w$') AND wk IS NOT NULL
  AND TRY_CAST(regexp_extract(cluster, '-([0-9]+)w$', 1) AS INTEGER) <> wk"""

RUN_CONFIG_JOIN = f"""WITH {SUBS},
{TIMERS}
SELECT k.submission_id, k.job, k.execution, k.partitioner, k.workers, k.iterations, r.elapsed_s
FROM keys k JOIN runs r ON r.job = k.job AND r.execution = k.execution AND r.partitioner = k.partitioner
  AND r.workers = k.workers"""

SUBMISSION_COVERAGE = f"""WITH {SUBS},
{TIMERS},
s AS (SELECT DISTINCT job, execution, partitioner, workers FROM keys)
SELECT s.job, s.partitioner, s.workers, count(*) AS submitted, count(r.elapsed_s) AS timed,
       count(*) - count(r.elapsed_s) AS missing
FROM s LEFT JOIN runs r ON r.job = s.job AND r.execution = s.execution AND r.partitioner = s.partitioner
  AND r.workers = s.workers
GROUP BY s.job, s.partitioner, s.workers"""

RESUBMITTED_RUNS = """WITH RECURSIVE sub AS (SELECT DISTINCT ON (submission_id) * FROM job_submissions ORDER BY submission_id),
roots AS (SELECT s.submission_id, s.submitted_at,
                 CASE WHEN p.submission_id IS NULL THEN s.submission_id ELSE s.retry_of END AS parent
          FROM sub s LEFT JOIN sub p ON p.submission_id = s.retry_of),
walk(submission_id, submitted_at, root, depth) AS (
  SELECT submission_id, submitted_at, parent, 0 FROM roots
  UNION ALL
  SELECT w.submission_id, w.submitted_at, r.parent, w.depth + 1 FROM walk w JOIN roots r ON r.submission_id = w.root
  WHERE r.parent <> w.root AND w.depth < 64),
final AS (SELECT DISTINCT ON (submission_id) submission_id, submitted_at, root FROM walk
          ORDER BY submission_id, depth DESC)
SELECT root AS first_id, count(*) AS attempts, arg_max(submission_id, (submitted_at, submission_id)) AS last_id,
       max(submitted_at) AS last_submitted_at
FROM final GROUP BY root HAVING count(*) >= 2"""

# Stored rank outputs --------------------------------------------------------

OUTPUT_RX = r"^([^/]*)/([^/]*)/([^/]*)/output-([0-9]+)workers/([^/]+)$"
CSV_RX = r'^(?:"((?:[^"]|"")*)"|([^",]*)),([^,"]*)$'
TUPLE_SINGLE_RX = r"^\('((?:[^'\\]|\\.)*)', (.*)\)$"
TUPLE_DOUBLE_RX = r'^\("((?:[^"\\]|\\.)*)", (.*)\)$'
# The same pattern inside a SQL string literal, quotes doubled.
TUPLE_SINGLE_SQL = TUPLE_SINGLE_RX.replace("'", "''")


def _unescape(col: str) -> str:
    """Undo the simple backslash escapes of a quoted Python string."""
    return f"regexp_replace({col}, '\\\\(.)', '\\1', 'g')"


_OUTPUT_LINES = f"""files AS (SELECT path, regexp_extract(path, '{OUTPUT_RX}', 1) AS job,
                  regexp_extract(path, '{OUTPUT_RX}', 2) AS execution,
                  regexp_extract(path, '{OUTPUT_RX}', 3) AS partitioner,
                  TRY_CAST(regexp_extract(path, '{OUTPUT_RX}', 4) AS INTEGER) AS workers, content
           FROM run_files WHERE regexp_matches(path, '{OUTPUT_RX}')
             AND starts_with(regexp_extract(path, '{OUTPUT_RX}', 5), 'part-') AND content IS NOT NULL),
lines AS (SELECT path, job, execution, partitioner, workers,
                 regexp_replace(unnest(string_split(content, chr(10))), '\\r$', '') AS line FROM files),
parsed AS (SELECT path, job, execution, partitioner, workers,
  CASE WHEN job = 'pagerankDF' AND regexp_matches(line, '{CSV_RX}') THEN
         CASE WHEN starts_with(line, '"') THEN replace(regexp_extract(line, '{CSV_RX}', 1), '""', '"')
              ELSE regexp_extract(line, '{CSV_RX}', 2) END
       WHEN job = 'pagerankRDD' AND regexp_matches(line, '{TUPLE_SINGLE_SQL}')
         THEN {_unescape(f"regexp_extract(line, '{TUPLE_SINGLE_SQL}', 1)")}
       WHEN job = 'pagerankRDD' AND regexp_matches(line, '{TUPLE_DOUBLE_RX}')
         THEN {_unescape(f"regexp_extract(line, '{TUPLE_DOUBLE_RX}', 1)")} END AS url0,
  CASE WHEN job = 'pagerankDF' AND regexp_matches(line, '{CSV_RX}')
         THEN {_number(f"regexp_extract(line, '{CSV_RX}', 3)")}
       WHEN job = 'pagerankRDD' AND regexp_matches(line, '{TUPLE_SINGLE_SQL}')
         THEN {_number(f"regexp_extract(line, '{TUPLE_SINGLE_SQL}', 2)")}
       WHEN job = 'pagerankRDD' AND regexp_matches(line, '{TUPLE_DOUBLE_RX}')
         THEN {_number(f"regexp_extract(line, '{TUPLE_DOUBLE_RX}', 2)")} END AS rank0
  FROM lines WHERE line <> ''),
outputs AS (SELECT path, job, execution, partitioner, workers,
                   CASE WHEN url0 IS NOT NULL AND rank0 IS NOT NULL THEN url0 END AS url,
                   CASE WHEN url0 IS NOT NULL AND rank0 IS NOT NULL THEN rank0 END AS rank FROM parsed)"""

READ_RANK_OUTPUTS = f"WITH {_OUTPUT_LINES}\nSELECT * FROM outputs"

COMPARE_RUN_OUTPUTS = f"""WITH {_OUTPUT_LINES}
SELECT job, url, count(DISTINCT (execution, partitioner, workers)) AS runs, min(rank) AS min_rank,
       max(rank) AS max_rank, max(rank) - min(rank) AS spread
FROM outputs WHERE url IS NOT NULL AND rank IS NOT NULL GROUP BY job, url"""


def _until_stable(max_rounds: int, tolerance: float) -> str:
    trace = " UNION ALL ".join(f"SELECT {k} AS round, url, rank FROM r{k}" for k in range(max_rounds + 1))
    return f"""WITH {EDGES},
{_rank_ctes(max_rounds, True)},
trace AS ({trace}),
moves AS (SELECT coalesce(c.round, p.round + 1) AS round,
                 max(abs(coalesce(c.rank, 0) - coalesce(p.rank, 0))) AS change
          FROM trace c FULL OUTER JOIN trace p ON c.url = p.url AND c.round = p.round + 1
          GROUP BY ALL),
stop AS (SELECT coalesce(min(round), {max_rounds}) AS k FROM moves
         WHERE round BETWEEN 1 AND {max_rounds} AND change < {tolerance})
SELECT t.url, t.rank, CAST(stop.k AS INTEGER) AS rounds FROM trace t JOIN stop ON t.round = stop.k"""


RANK_UNTIL_STABLE = _until_stable(100, 1e-6)


# Targets of at least one percent of all lines, with their exact line counts
# (an estimate within any error bound).
APPROX_HEAVY_TARGETS = f"""WITH {EDGES},
n AS (SELECT count(*) AS total FROM edges)
SELECT dst AS url, count(*) AS est_in_links FROM edges, n
GROUP BY dst HAVING count(*) >= 0.01 * any_value(n.total)"""


TIMER_DIR_RX = r"^(([^/]*)/([^/]*)/([^/]*)/timer/timer-([0-9]+)workers)/.+$"
OUTPUT_DIR_RX = r"^(([^/]*)/([^/]*)/([^/]*)/output-([0-9]+)workers)/.+$"


def _dirs(kind: str, rx: str) -> str:
    return (f"SELECT regexp_extract(path, '{rx}', 1) AS directory, '{kind}' AS kind, "
            f"regexp_extract(path, '{rx}', 2) AS job, regexp_extract(path, '{rx}', 3) AS execution, "
            f"regexp_extract(path, '{rx}', 4) AS partitioner, "
            f"TRY_CAST(regexp_extract(path, '{rx}', 5) AS INTEGER) AS workers, path "
            f"FROM run_files WHERE regexp_matches(path, '{rx}')")


INCOMPLETE_RUN_DIRS = f"""WITH objects AS ({_dirs('timer', TIMER_DIR_RX)} UNION ALL {_dirs('output', OUTPUT_DIR_RX)})
SELECT directory, kind, job, execution, partitioner, workers, count(*) AS files
FROM objects GROUP BY directory, kind, job, execution, partitioner, workers
HAVING NOT bool_or(path = directory || '/_SUCCESS')"""


# Every complete statement above, by query name; the partitioned and resumed
# jobs return the same ranks as the set-mode job.
QUERIES = {name.lower(): value for name, value in dict(globals()).items()
           if name.isupper() and not name.startswith("_") and isinstance(value, str)
           and value.lstrip().upper().startswith(("WITH", "SELECT"))}
