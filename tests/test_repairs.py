"""Odd inputs of the submission, timing and ranking jobs."""

import datetime as dt

from pyspark.sql import functions as F

from linkrank.operators.rank import hot_sources, join_degrees, pagerank
from linkrank.operators.submissions import validate_arguments
from linkrank.operators.timings import partitioner_effect, speedup_report
from linkrank.plans.runs import merge_timing_history
from linkrank.sources.sinks import write_ranks_csv

NOW = dt.datetime(2026, 3, 1)


def test_any_number_of_arguments(spark):
    full = ["in", "10", "bucket", "output-1workers", "timer-1workers", "execution-1", "1", "url-partionner", "more"]
    rows = [(n, NOW, "rank-cluster-1w", "pagerankDF.py", full[:n], None) for n in (0, 7, 8, 9)]
    df = spark.createDataFrame(rows, "submission_id long, submitted_at timestamp, cluster string, script string, argv array<string>, retry_of long")
    assert {r.submission_id: r.reason for r in validate_arguments(df).collect()} == {0: "usage", 7: "usage", 8: None, 9: "usage"}


def test_ranks_csv_reads_back(spark, scratch):
    urls = ['"a, b"@en', "x\\", 'q"', "", "<plain>", "\\\"mixed\\\","]
    write_ranks_csv(spark.createDataFrame([(u, float(i)) for i, u in enumerate(urls)], "url string, rank double"), f"{scratch}/ranks")
    back = spark.read.schema("url string, rank double").option("escape", '"').csv(f"{scratch}/ranks")
    assert {r["rank"]: r.url or "" for r in back.collect()} == {float(i): u for i, u in enumerate(urls)}


def test_no_time_gives_no_ratio(spark):
    means = spark.createDataFrame([("pagerankDF", p, 1, 0.0, 1) for p in ("url-partionner", "no-url-partionner")],
                                  "job string, partitioner string, workers int, mean_s double, runs long")
    assert {r.speedup for r in speedup_report(means).collect()} == {None}
    assert {r.ratio for r in partitioner_effect(means).collect()} == {None}


def test_history_in_any_batches(spark, scratch):
    base = "pagerankRDD/execution-1/url-partionner/timer/timer-1workers/part-0000"
    files = [(base + "0", 3, NOW, "9.0\n"), (base + "1", 3, NOW, "5.0\n"), (base + "2", 0, NOW, "")]
    schema = "path string, size_bytes long, updated_at timestamp, content string"
    for n, keep in ((2, [5.0]), (3, [])):
        for k, batches in enumerate(([files[:n]], [[f] for f in files[:n]], [[f] for f in files[:n][::-1]])):
            for batch in batches:
                table = merge_timing_history(spark, spark.createDataFrame(batch, schema), f"{scratch}/{n}-{k}")
            assert [r.elapsed_s for r in table.collect()] == keep


def test_a_source_with_most_links(spark):
    links = spark.range(50_000).select(F.when(F.col("id") % 5 > 0, "hub").otherwise(F.concat(F.lit("p"), "id")).alias("src"),
                                       F.col("id").cast("string").alias("dst"))
    degrees = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    hot = hot_sources(degrees, "deg", 8)
    assert [r.src for r in hot.collect()] == ["hub"]
    joined = join_degrees(links, degrees, hot)
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 50_000 and max(sizes) < 2.5 * 50_000 / 8
    assert joined.where("src = 'hub' and deg = 40000").count() == 40_000
    assert pagerank(links, 1).count() == 50_000
