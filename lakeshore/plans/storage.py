"""Storage health and layout reports over exported file-system metadata:
datanode liveness, replication audit and the periodic replication report, usage per
directory, compaction candidates, warehouse inventory and rack-loss risk.

No join forces a broadcast: Spark broadcasts the host table while it is small, and
shuffles it on clusters where it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.paths import extension, file_name, in_prefix, parent_dir, partition_map, path_segments
from lakeshore.functions.timeutil import seconds_between, utc_date, utc_floor
from lakeshore.functions.uptime import uptime_spans
from lakeshore.operators.joins import interval_join, overlapping_pairs
from lakeshore.session import materialize, ship_package, unique_name
from lakeshore.sources.tables import read_table

# A datanode is dead after this many seconds without a heartbeat (2 x 5 min
# recheck + 10 x 3 s heartbeat, scaled to the exported settings: 90 s).
DEAD_AFTER_S = 90
REPORT_INTERVAL_S = 30
AUDIT_PREFIX = "/datasets"
BLOCK_BYTES = 134217728


def hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "datanodes")


def latest_beat_instant(beats: DataFrame):
    """The newest heartbeat instant (a single scalar)."""
    return beats.agg(F.max("beat_ts")).first()[0]


def liveness(datanodes: DataFrame, beats: DataFrame, at) -> DataFrame:
    """Per host: last beat at or before ``at``, seconds silent and live flag."""
    last = (beats.filter(F.col("beat_ts") <= F.lit(at))
                 .groupBy("host_id").agg(F.max("beat_ts").alias("last_beat_ts")))
    silent = seconds_between(F.lit(at), F.col("last_beat_ts"))
    return (datanodes.select("host_id", "hostname", "decommissioned")
            .join(last, "host_id", "left")
            .withColumn("silent_s", silent)
            .withColumn("live", F.coalesce(F.col("silent_s") <= DEAD_AFTER_S, F.lit(False))))


def node_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    beats = read_table(spark, data_dir, "dn_heartbeats")
    return liveness(hosts(spark, data_dir), beats, latest_beat_instant(beats)).select(
        "host_id", "hostname", "decommissioned", "last_beat_ts", "silent_s", "live")


def finalized_replicas(reports: DataFrame) -> DataFrame:
    """Distinct (block_id, host_id) with a FINALIZED replica (repeated reports once)."""
    return (reports.filter((F.col("state") == "FINALIZED") & F.col("host_id").isNotNull())
                   .select("block_id", "host_id").distinct())


def known_blocks(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Blocks of listed files with their file's path and target replication."""
    blocks = reports.select("block_id", "file_id").distinct()
    return blocks.join(files.select("file_id", "path", F.col("replication").alias("target")), "file_id")


def replication_audit(spark: SparkSession, data_dir: str, prefix: str = AUDIT_PREFIX) -> DataFrame:
    """Blocks under ``prefix`` with fewer live finalized replicas than their target."""
    beats = read_table(spark, data_dir, "dn_heartbeats")
    live = liveness(hosts(spark, data_dir), beats, latest_beat_instant(beats))
    serving = live.filter(F.col("live") & ~F.col("decommissioned")).select("host_id")
    reports = read_table(spark, data_dir, "block_reports")
    files = read_table(spark, data_dir, "fs_files").filter(in_prefix(F.col("path"), prefix))
    counts = (finalized_replicas(reports).join(serving, "host_id")
              .groupBy("block_id").agg(F.count(F.lit(1)).alias("live_replicas")))
    blocks = known_blocks(reports, files)
    out = (blocks.join(counts, "block_id", "left")
                 .withColumn("live_replicas", F.coalesce(F.col("live_replicas"), F.lit(0)).cast("long"))
                 .filter(F.col("live_replicas") < F.col("target")))
    return out.select("block_id", "file_id", "path", "target", "live_replicas",
                      F.when(F.col("live_replicas") == 0, F.lit("missing")).otherwise(F.lit("under")).alias("status"))


def node_loss_impact(spark: SparkSession, data_dir: str, raw_prefix: str = "/datasets/") -> DataFrame:
    """Per host, what would be lost with it: blocks whose only usable replica it holds.

    A block has one usable replica exactly when the smallest and the largest of its usable
    hosts are the same, so blocks need no lists of hosts.  Files under ``raw_prefix`` hold
    raw data, which no job can compute again.
    """
    beats = read_table(spark, data_dir, "dn_heartbeats")
    dn = liveness(hosts(spark, data_dir), beats, latest_beat_instant(beats))
    usable = dn.where(F.col("live") & ~F.col("decommissioned")).select(F.col("host_id").alias("usable")).distinct()
    reports = read_table(spark, data_dir, "block_reports")
    found = reports.join(usable, (F.col("host_id") == F.col("usable")) & (F.col("state") == "FINALIZED"), "left")
    blocks = (found.groupBy("file_id", "block_id")
              .agg(F.min("usable").alias("host_id"), F.max("usable").alias("_last"), F.max("num_bytes").alias("bytes"))
              .where(F.col("host_id") == F.col("_last")))
    raw = (read_table(spark, data_dir, "fs_files").where(F.col("path").startswith(raw_prefix))
           .select("file_id", F.lit(1).alias("raw")).distinct())
    lost = (blocks.groupBy("host_id", "file_id").agg(F.count(F.lit(1)).alias("blocks"), F.sum("bytes").alias("bytes"))
            .join(raw, "file_id", "left").groupBy("host_id")
            .agg(F.sum("blocks").alias("sole_blocks"), F.sum("bytes").alias("sole_bytes"),
                 F.count(F.lit(1)).alias("files_lost"), F.sum("raw").alias("raw_files_lost")))
    return dn.select("host_id", "hostname").join(lost, "host_id", "left").na.fill(
        0, ["sole_blocks", "sole_bytes", "files_lost", "raw_files_lost"])


def replication_watch(spark: SparkSession, data_dir: str, prefix: str = AUDIT_PREFIX,
                      interval_s: int = REPORT_INTERVAL_S) -> DataFrame:
    """The replication report at every ``interval_s`` tick of the heartbeat span.

    Rather than re-auditing every block at every tick, blocks are grouped by their
    replica signature (set of serving hosts holding a finalized copy, target,
    under-prefix flag), and ticks by their set of live hosts.  Counts per (live set,
    signature) come from a join on host, so the work is ticks' distinct live sets
    times distinct signatures, independent of the number of blocks.
    """
    dn = hosts(spark, data_dir)
    beats = read_table(spark, data_dir, "dn_heartbeats")
    span = beats.agg(F.min("beat_ts").alias("s"), F.max("beat_ts").alias("e")).first()
    s_ts, e_ts = span["s"], span["e"]
    if s_ts is None:  # no beats, no ticks
        return spark.createDataFrame([], "tick_ts timestamp, live long, dead long, under_all long, missing_all long, under_prefix long")
    total_hosts = dn.count()
    n_ticks = int((e_ts - s_ts).total_seconds() // interval_s) + 1
    tick_of = lambda k: F.timestamp_micros(F.unix_micros(F.lit(s_ts)) + k * F.lit(interval_s * 1_000_000))

    # Each beat keeps its host live for the ticks in [beat, beat + 90 s].
    rel = (F.unix_micros("beat_ts") - F.unix_micros(F.lit(s_ts))) / F.lit(1_000_000.0)
    k_lo = F.greatest(F.ceil(rel / interval_s), F.lit(0))
    k_hi = F.least(F.floor((rel + DEAD_AFTER_S) / interval_s), F.lit(n_ticks - 1))
    tick_host = (beats.join(dn.select("host_id"), "host_id")
                 .select("host_id", F.explode(F.sequence(k_lo.cast("long"), k_hi.cast("long"))).alias("k"))
                 .filter(F.col("k") <= n_ticks - 1).distinct())
    tick_sets = tick_host.groupBy("k").agg(F.array_sort(F.collect_set("host_id")).alias("live_set"))
    ticks = spark.range(n_ticks).withColumnRenamed("id", "k").join(tick_sets, "k", "left")
    ticks = ticks.withColumn("live_set", F.coalesce(F.col("live_set"), F.array().cast("array<bigint>")))
    ticks = ticks.withColumn("set_id", F.xxhash64(F.col("live_set")))
    live_sets = ticks.select("set_id", "live_set").distinct()
    set_host = live_sets.select("set_id", F.explode("live_set").alias("host_id"))

    reports = read_table(spark, data_dir, "block_reports")
    files = read_table(spark, data_dir, "fs_files")
    serving = dn.filter(~F.col("decommissioned")).select("host_id")
    replicas = finalized_replicas(reports).join(serving, "host_id")
    sig_hosts = replicas.groupBy("block_id").agg(F.array_sort(F.collect_set("host_id")).alias("hosts"))
    # A block counts once: the largest target among its listed files, and under the
    # prefix if any of its files is.
    per_block = (known_blocks(reports, files)
                 .groupBy("block_id")
                 .agg(F.max("target").alias("target"),
                      F.bool_or(in_prefix(F.col("path"), prefix)).alias("under_prefix")))
    blocks = (per_block.join(sig_hosts, "block_id", "left")
              .select("target", "under_prefix",
                      F.coalesce(F.col("hosts"), F.array().cast("array<bigint>")).alias("hosts")))
    sigs = (blocks.groupBy("hosts", "target", "under_prefix").agg(F.count(F.lit(1)).alias("n_blocks"))
                  .withColumn("sig_id", F.xxhash64("hosts", "target", "under_prefix")))
    totals = sigs.agg(F.sum("n_blocks").alias("all_blocks")).first()["all_blocks"] or 0

    sig_host = sigs.select("sig_id", F.explode("hosts").alias("host_id"))
    live_n = (set_host.join(sig_host, "host_id")
              .groupBy("set_id", "sig_id").agg(F.count(F.lit(1)).alias("live")))
    per = live_n.join(sigs.select("sig_id", "target", "under_prefix", "n_blocks"), "sig_id")
    under = (F.col("live") >= 1) & (F.col("live") < F.col("target"))
    set_counts = per.groupBy("set_id").agg(
        F.sum("n_blocks").alias("covered"),
        F.sum(F.when(under, F.col("n_blocks")).otherwise(0)).alias("under_all"),
        F.sum(F.when(under & F.col("under_prefix"), F.col("n_blocks")).otherwise(0)).alias("under_prefix"))
    out = ticks.join(set_counts, "set_id", "left")
    live = F.size("live_set").cast("long")
    return out.select(tick_of(F.col("k")).alias("tick_ts"), live.alias("live"),
                      (F.lit(total_hosts) - live).cast("long").alias("dead"),
                      F.coalesce(F.col("under_all"), F.lit(0)).cast("long").alias("under_all"),
                      (F.lit(totals) - F.coalesce(F.col("covered"), F.lit(0))).cast("long").alias("missing_all"),
                      F.coalesce(F.col("under_prefix"), F.lit(0)).cast("long").alias("under_prefix"))


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "fs_files")
    blocks = F.ceil(F.col("length") / F.col("block_size"))
    return (files.groupBy(parent_dir(F.col("path")).alias("directory"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                 F.sum(blocks).cast("long").alias("blocks"),
                 F.count_if(F.col("length") < F.col("block_size")).alias("small_files"))
            .withColumn("small_share", F.col("small_files") / F.col("files")))


def compaction_plan(spark: SparkSession, data_dir: str, target_bytes: int = BLOCK_BYTES) -> DataFrame:
    files = read_table(spark, data_dir, "fs_files").filter(F.col("path").endswith(".parquet"))
    return (files.groupBy(parent_dir(F.col("path")).alias("directory"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                 F.count_if(F.col("length") < target_bytes).alias("small_files"))
            .withColumn("target_files", F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("long"))
            .withColumn("needs_compaction", F.col("files") > F.col("target_files")))


def small_file_trend(spark: SparkSession, data_dir: str, target_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Small files and their bytes per processed partition and modification day, with
    running totals, to see where compaction falls due."""
    files = read_table(spark, data_dir, "fs_files").filter(
        F.col("path").startswith("/datasets_processed/") & F.col("path").endswith(".parquet"))
    small = F.col("length") < target_bytes
    daily = (files.groupBy(parent_dir(F.col("path")).alias("partition_path"), utc_date(F.col("mod_ts")).alias("mod_date"))
             .agg(F.count(F.lit(1)).alias("new_files"), F.count_if(small).alias("new_small_files"),
                  F.coalesce(F.sum(F.when(small, F.col("length"))), F.lit(0)).alias("new_small_bytes")))
    so_far = Window.partitionBy("partition_path").orderBy("mod_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("small_files", F.sum("new_small_files").over(so_far)) \
        .withColumn("small_bytes", F.sum("new_small_bytes").over(so_far))


WAREHOUSE_ROOTS = ("/user/hive/warehouse/", "/datasets_processed/")


def table_and_partition(path: Column) -> tuple[Column, Column]:
    """Split a warehouse file path into its table directory and key=value partition chain."""
    segs = path_segments(path)
    n = F.size(segs)
    idx = F.sequence(F.lit(0), n - 2)
    # First j whose next segment is the file or a key=value directory.
    is_cut = lambda j: (j + 1 == n - 1) | F.element_at(segs, j + 2).contains("=")
    j = F.element_at(F.filter(idx, is_cut), 1)
    table = F.concat(F.lit("/"), F.array_join(F.slice(segs, 1, j + 1), "/"))
    parts = F.array_join(F.slice(segs, j + 2, n - j - 2), "/")
    return table, parts


def warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "fs_files").filter(
        F.col("path").startswith(WAREHOUSE_ROOTS[0]) | F.col("path").startswith(WAREHOUSE_ROOTS[1]))
    table, parts = table_and_partition(F.col("path"))
    t = files.select(table.alias("table_path"), parts.alias("partition_path"), "length")
    return (t.rollup("table_path", "partition_path")
             .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
             .filter(F.col("table_path").isNotNull()))


def files_blocks_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "fs_files").select("file_id", "path", "length", "block_size",
                                                           F.lit(True).alias("_f"))
    blocks = (read_table(spark, data_dir, "block_reports").groupBy("file_id")
              .agg(F.count_distinct("block_id").alias("blocks")).withColumn("_b", F.lit(True)))
    j = files.join(blocks, "file_id", "full_outer")
    expected = F.ceil(F.col("length") / F.col("block_size")).cast("long")
    return j.select("file_id", "path", "length",
                    F.coalesce(F.col("blocks"), F.lit(0)).cast("long").alias("blocks"),
                    expected.alias("expected_blocks"),
                    F.coalesce(F.col("_f") & F.col("_b") & (F.col("blocks") == expected), F.lit(False)).alias("consistent"))


def single_rack_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks with 2+ finalized replicas, all in one rack (one rack loss loses them)."""
    reports = read_table(spark, data_dir, "block_reports")
    racks = hosts(spark, data_dir).select("host_id", "rack")
    rep = (reports.filter((F.col("state") == "FINALIZED") & F.col("host_id").isNotNull())
                  .select("block_id", "file_id", "host_id").distinct().join(racks, "host_id"))
    return (rep.groupBy("block_id")
               .agg(F.max("file_id").alias("file_id"), F.count_distinct("host_id").alias("replicas"),
                    F.count_distinct("rack").alias("_racks"), F.max("rack").alias("rack"))
               .filter((F.col("replicas") >= 2) & (F.col("_racks") == 1))
               .select("block_id", "file_id", "replicas", "rack"))


def datanode_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_table(spark, data_dir, "block_reports").filter(F.col("host_id").isNotNull())
    rep = reports.groupBy("block_id", "host_id").agg(F.max("num_bytes").alias("num_bytes"))
    per = rep.groupBy("host_id").agg(F.count(F.lit(1)).alias("replicas"), F.sum("num_bytes").alias("stored_bytes"))
    dn = hosts(spark, data_dir)
    t = (dn.join(per, "host_id", "left")
           .withColumn("replicas", F.coalesce("replicas", F.lit(0)).cast("long"))
           .withColumn("stored_bytes", F.coalesce("stored_bytes", F.lit(0)).cast("long"))
           .withColumn("fill", F.col("stored_bytes") / F.col("capacity_bytes")))
    t = materialize(t, "datanode-usage")
    cluster = F.lit(t.where(~F.col("decommissioned")).agg(F.sum("stored_bytes") / F.sum("capacity_bytes")).first()[0]).cast("double")
    return t.select("host_id", "rack", "replicas", "stored_bytes", "fill",
                    (F.col("fill") - cluster).alias("deviation"))


def heartbeat_minute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct beats per host per UTC minute, with explicit zero rows for silent minutes.

    The minute range is two scalars; each host explodes it locally, so the grid
    needs no join between hosts and minutes.
    """
    beats = read_table(spark, data_dir, "dn_heartbeats")
    span = beats.agg(F.min("beat_ts").alias("s"), F.max("beat_ts").alias("e")).first()
    minute = lambda c: utc_floor(c, 60)
    grid = hosts(spark, data_dir).select(
        "host_id", F.explode(F.sequence(minute(F.lit(span["s"])), minute(F.lit(span["e"])),
                                        F.expr("INTERVAL 1 MINUTE"))).alias("minute_start"))
    counts = (beats.select("host_id", "beat_ts").distinct()
              .groupBy("host_id", minute(F.col("beat_ts")).alias("minute_start"))
              .agg(F.count(F.lit(1)).alias("beats")))
    return (grid.join(counts, ["host_id", "minute_start"], "left")
                .select("host_id", "minute_start", F.coalesce("beats", F.lit(0)).cast("long").alias("beats"),
                        F.lit(20).alias("expected"))
                .withColumn("short", F.col("beats") < 15))


LATEST_BEATS_QUERY = """
SELECT d.host_id, d.hostname, b.beat_ts
FROM {hosts} d,
     LATERAL (SELECT DISTINCT h.beat_ts FROM {beats} h WHERE h.host_id = d.host_id
              ORDER BY h.beat_ts DESC LIMIT {k}) b
"""


def latest_beats_per_host(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k latest distinct beats per host, via a correlated per-host subquery.

    Spark decorrelates the LATERAL ... LIMIT into a per-host window with a
    map-side group limit, so only k+1 beats per host and task cross the shuffle.
    The (k+1)-th beat is fetched so the k-th has its gap to the next older one.
    """
    hv, bv = unique_name("hosts"), unique_name("beats")
    hosts(spark, data_dir).createOrReplaceTempView(hv)
    read_table(spark, data_dir, "dn_heartbeats").createOrReplaceTempView(bv)
    top = spark.sql(LATEST_BEATS_QUERY.format(hosts=hv, beats=bv, k=k + 1))
    w = Window.partitionBy("host_id").orderBy(F.col("beat_ts").desc())
    ranked = top.select("host_id", "hostname", "beat_ts", F.row_number().over(w).alias("pos"),
                        F.lead("beat_ts").over(w).alias("_older"))
    return (ranked.filter(F.col("pos") <= k)
                  .select("host_id", F.col("pos").cast("int"), "hostname", "beat_ts",
                          seconds_between(F.col("beat_ts"), F.col("_older")).alias("gap_s")))


def containers_with_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers enriched with host name and rack."""
    c = read_table(spark, data_dir, "yarn_containers")
    h = hosts(spark, data_dir).select("host_id", "hostname", "rack")
    return c.join(h, "host_id", "left").select(
        "container_id", "app_id", "queue", "hostname", "rack",
        seconds_between(F.col("end_ts"), F.col("start_ts")).alias("run_s"))


def datanode_uptime_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's unbroken times up and down, from the first to the last beat of all."""
    ship_package(spark)
    beats = read_table(spark, data_dir, "dn_heartbeats")
    span = beats.agg(F.min("beat_ts").alias("s"), F.max("beat_ts").alias("e")).first()
    rows = hosts(spark, data_dir).select("host_id").join(beats.select("host_id", "beat_ts").distinct(), "host_id", "left")
    rows = rows.where(F.lit(span["s"] is not None)).withColumns({
        "first_ts": F.lit(span["s"]).cast("timestamp"), "last_ts": F.lit(span["e"]).cast("timestamp"), "silent_after_s": F.lit(DEAD_AFTER_S)})
    return uptime_spans(rows.asTable().partitionBy("host_id").orderBy("beat_ts"))


def container_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of containers that ran on one host at the same time, and the time they shared."""
    ran = read_table(spark, data_dir, "yarn_containers").where(F.col("host_id").isNotNull()).select(
        "container_id", "host_id", "app_id", "start_ts", "end_ts")
    pairs = overlapping_pairs(ran, ["host_id"], "container_id", "start_ts", "end_ts")
    first = F.col("container_id") < F.col("other_container_id")
    return pairs.select(F.least("container_id", "other_container_id").alias("container_a"),
                        F.greatest("container_id", "other_container_id").alias("container_b"), "host_id",
                        F.when(first, F.col("app_id")).otherwise(F.col("other_app_id")).alias("app_a"),
                        F.when(first, F.col("other_app_id")).otherwise(F.col("app_id")).alias("app_b"),
                        F.col("other_start_ts").alias("shared_from"), F.least("end_ts", "other_end_ts").alias("shared_to"))


def container_host_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heartbeats of each container's host while it ran: a binned point-in-interval join."""
    c = read_table(spark, data_dir, "yarn_containers").select("container_id", "host_id", "start_ts", "end_ts")
    beats = read_table(spark, data_dir, "dn_heartbeats").select("host_id", "beat_ts").distinct()
    last = latest_beat_instant(beats)
    pairs = interval_join(beats, c, ["host_id"], "beat_ts", "start_ts", "end_ts",
                          open_end_until=F.lit(last)).select("container_id", "host_id", "beat_ts")
    w = Window.partitionBy("container_id").orderBy("beat_ts")
    gaps = pairs.withColumn("_gap", seconds_between(F.col("beat_ts"), F.lag("beat_ts").over(w)))
    return (gaps.groupBy("container_id", "host_id")
                .agg(F.count(F.lit(1)).alias("beats"), F.min("beat_ts").alias("first_beat_ts"),
                     F.max("beat_ts").alias("last_beat_ts"),
                     F.coalesce(F.max("_gap"), F.lit(0.0)).alias("max_gap_s")))


def all_known_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path known from the listing, the landing feed and the event logs."""
    listing = read_table(spark, data_dir, "fs_files").select("path", F.lit("listing").alias("source"))
    landing = read_table(spark, data_dir, "ticks_raw").select(F.col("src_file").alias("path"),
                                                               F.lit("landing").alias("source"))
    logs = read_table(spark, data_dir, "spark_log_lines").select(F.col("log_path").alias("path"),
                                                                  F.lit("eventlog").alias("source"))
    return listing.union(landing).union(logs).distinct()


def path_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone, file name, extension, key=value partition map and depth of each listed path."""
    files = read_table(spark, data_dir, "fs_files")
    segs = path_segments(F.col("path"))
    name = file_name(F.col("path"))
    return files.select("file_id", F.element_at(segs, 1).alias("zone"), name.alias("file_name"),
                        extension(name).alias("extension"), partition_map(F.col("path")).alias("partitions"),
                        F.size(segs).cast("int").alias("depth"))


def heartbeat_receive_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per datanode: beats received, exact median and p99 of receive minus send
    time in seconds, and the largest lag; tells network delay from silence."""
    from lakeshore.operators.quantiles import exact_quantiles
    beats = read_table(spark, data_dir, "dn_heartbeats").select(
        "host_id", seconds_between(F.col("recv_ts"), F.col("beat_ts")).alias("lag_s"))
    q = exact_quantiles(beats, ["host_id"], "lag_s", {"p50_lag_s": 0.5, "p99_lag_s": 0.99})
    return q.select("host_id", F.col("n").alias("beats"), "p50_lag_s", "p99_lag_s", F.col("max").alias("max_lag_s"))


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB statements of the same results, used by the tests as oracles.

_SECONDS = "(epoch_us({a}) - epoch_us({b})) / 1e6"

NODE_LIVENESS_SQL = """
WITH t0 AS (SELECT max(beat_ts) AS t0 FROM dn_heartbeats),
last AS (SELECT host_id, max(beat_ts) AS last_beat_ts FROM dn_heartbeats, t0 WHERE beat_ts <= t0 GROUP BY host_id)
SELECT d.host_id, d.hostname, d.decommissioned, l.last_beat_ts,
       (epoch_us(t0.t0) - epoch_us(l.last_beat_ts)) / 1e6 AS silent_s,
       coalesce((epoch_us(t0.t0) - epoch_us(l.last_beat_ts)) / 1e6 <= 90, false) AS live
FROM datanodes d CROSS JOIN t0 LEFT JOIN last l USING (host_id)
"""

_LIVE_HOSTS_SQL = """
live_hosts AS (
    SELECT d.host_id FROM datanodes d
    JOIN (SELECT host_id, max(beat_ts) AS lb FROM dn_heartbeats GROUP BY host_id) l USING (host_id)
    WHERE NOT d.decommissioned
      AND (epoch_us((SELECT max(beat_ts) FROM dn_heartbeats)) - epoch_us(l.lb)) / 1e6 <= 90
)
"""

REPLICATION_AUDIT_SQL = "WITH " + _LIVE_HOSTS_SQL + """
, blocks AS (SELECT DISTINCT b.block_id, b.file_id, f.path, f.replication AS target
             FROM block_reports b JOIN fs_files f USING (file_id)
             WHERE f.path = '/datasets' OR f.path LIKE '/datasets/%'),
live AS (SELECT block_id, count(DISTINCT host_id) AS n FROM block_reports
         WHERE state = 'FINALIZED' AND host_id IN (SELECT host_id FROM live_hosts) GROUP BY block_id)
SELECT block_id, file_id, path, target, coalesce(n, 0) AS live_replicas,
       CASE WHEN coalesce(n, 0) = 0 THEN 'missing' ELSE 'under' END AS status
FROM blocks LEFT JOIN live USING (block_id) WHERE coalesce(n, 0) < target
"""

REPLICATION_WATCH_SQL = """
WITH span AS (SELECT min(beat_ts) AS s, max(beat_ts) AS e FROM dn_heartbeats),
ticks AS (SELECT s + to_seconds(30 * k) AS t FROM span,
          range(0, CAST(floor((epoch_us(e) - epoch_us(s)) / 30e6) AS BIGINT) + 1) r(k)),
live AS (SELECT t.t, d.host_id, d.decommissioned FROM ticks t JOIN datanodes d ON true
         WHERE EXISTS (SELECT 1 FROM dn_heartbeats h WHERE h.host_id = d.host_id AND h.beat_ts <= t.t
                       AND h.beat_ts >= t.t - INTERVAL 90 SECOND)),
blocks AS (SELECT b.block_id, max(f.replication) AS target,
                  bool_or(f.path = '/datasets' OR f.path LIKE '/datasets/%') AS pre
           FROM block_reports b JOIN fs_files f USING (file_id) GROUP BY b.block_id),
reps AS (SELECT DISTINCT block_id, host_id FROM block_reports WHERE state = 'FINALIZED' AND host_id IS NOT NULL),
per AS (SELECT t.t, b.block_id, b.target, b.pre,
               (SELECT count(*) FROM reps r JOIN live l ON l.host_id = r.host_id
                WHERE r.block_id = b.block_id AND l.t = t.t AND NOT l.decommissioned) AS n
        FROM ticks t JOIN blocks b ON true)
SELECT t AS tick_ts,
       (SELECT count(*) FROM live l WHERE l.t = per.t) AS live,
       (SELECT count(*) FROM datanodes) - (SELECT count(*) FROM live l WHERE l.t = per.t) AS dead,
       count(*) FILTER (WHERE n >= 1 AND n < target) AS under_all,
       count(*) FILTER (WHERE n = 0) AS missing_all,
       count(*) FILTER (WHERE n >= 1 AND n < target AND pre) AS under_prefix
FROM per GROUP BY t
"""

STORAGE_USAGE_SQL = """
SELECT regexp_replace(path, '/[^/]*$', '') AS directory, count(*) AS files, sum(length) AS bytes,
       CAST(sum(ceil(length / block_size)) AS BIGINT) AS blocks,
       count(*) FILTER (WHERE length < block_size) AS small_files,
       count(*) FILTER (WHERE length < block_size) / count(*) AS small_share
FROM fs_files GROUP BY 1
"""

SMALL_FILE_TREND_SQL = """
WITH d AS (
  SELECT regexp_replace(path, '/[^/]*$', '') AS partition_path, CAST(mod_ts AS DATE) AS mod_date, count(*) AS new_files,
         count(*) FILTER (WHERE length < 134217728) AS new_small_files,
         CAST(coalesce(sum(length) FILTER (WHERE length < 134217728), 0) AS BIGINT) AS new_small_bytes
  FROM fs_files WHERE path LIKE '/datasets\\_processed/%.parquet' ESCAPE '\\' GROUP BY ALL)
SELECT *, CAST(sum(new_small_files) OVER w AS BIGINT) AS small_files, CAST(sum(new_small_bytes) OVER w AS BIGINT) AS small_bytes
FROM d WINDOW w AS (PARTITION BY partition_path ORDER BY mod_date)
"""

COMPACTION_PLAN_SQL = """
SELECT regexp_replace(path, '/[^/]*$', '') AS directory, count(*) AS files, sum(length) AS bytes,
       count(*) FILTER (WHERE length < 134217728) AS small_files,
       CAST(greatest(1, ceil(sum(length) / 134217728)) AS BIGINT) AS target_files,
       count(*) > greatest(1, ceil(sum(length) / 134217728)) AS needs_compaction
FROM fs_files WHERE path LIKE '%.parquet' GROUP BY 1
"""

FILES_BLOCKS_OUTER_SQL = """
WITH b AS (SELECT file_id, count(DISTINCT block_id) AS n FROM block_reports GROUP BY file_id)
SELECT coalesce(f.file_id, b.file_id) AS file_id, f.path, f.length, coalesce(b.n, 0) AS blocks,
       CAST(ceil(f.length / f.block_size) AS BIGINT) AS expected_blocks,
       coalesce(f.file_id IS NOT NULL AND b.file_id IS NOT NULL AND b.n = ceil(f.length / f.block_size), false)
           AS consistent
FROM fs_files f FULL JOIN b ON f.file_id = b.file_id
"""

SINGLE_RACK_BLOCKS_SQL = """
WITH r AS (SELECT DISTINCT b.block_id, b.file_id, b.host_id, d.rack
           FROM block_reports b JOIN datanodes d USING (host_id) WHERE b.state = 'FINALIZED')
SELECT block_id, max(file_id) AS file_id, count(DISTINCT host_id) AS replicas, max(rack) AS rack
FROM r GROUP BY block_id HAVING count(DISTINCT host_id) >= 2 AND count(DISTINCT rack) = 1
"""

DATANODE_USAGE_SQL = """
WITH r AS (SELECT block_id, host_id, max(num_bytes) AS b FROM block_reports WHERE host_id IS NOT NULL GROUP BY ALL),
p AS (SELECT host_id, count(*) AS replicas, sum(b) AS stored FROM r GROUP BY host_id),
t AS (SELECT d.*, coalesce(p.replicas, 0) AS replicas, CAST(coalesce(p.stored, 0) AS BIGINT) AS stored_bytes
      FROM datanodes d LEFT JOIN p USING (host_id))
SELECT host_id, rack, replicas, stored_bytes, stored_bytes / capacity_bytes AS fill,
       stored_bytes / capacity_bytes
         - (SELECT sum(stored_bytes) / sum(capacity_bytes) FROM t WHERE NOT decommissioned) AS deviation
FROM t
"""

HEARTBEAT_MINUTE_COVERAGE_SQL = """
WITH span AS (SELECT date_trunc('minute', min(beat_ts)) AS s, date_trunc('minute', max(beat_ts)) AS e FROM dn_heartbeats),
minutes AS (SELECT unnest(generate_series(s, e, INTERVAL 1 MINUTE)) AS m FROM span),
c AS (SELECT host_id, date_trunc('minute', beat_ts) AS m, count(DISTINCT beat_ts) AS n FROM dn_heartbeats GROUP BY ALL)
SELECT d.host_id, minutes.m AS minute_start, coalesce(c.n, 0) AS beats, 20 AS expected, coalesce(c.n, 0) < 15 AS short
FROM datanodes d JOIN minutes ON true LEFT JOIN c ON c.host_id = d.host_id AND c.m = minutes.m
"""

LATEST_BEATS_PER_HOST_SQL = """
WITH b AS (SELECT DISTINCT host_id, beat_ts FROM dn_heartbeats),
r AS (SELECT host_id, beat_ts, row_number() OVER (PARTITION BY host_id ORDER BY beat_ts DESC) AS pos,
             lead(beat_ts) OVER (PARTITION BY host_id ORDER BY beat_ts DESC) AS older FROM b)
SELECT r.host_id, CAST(pos AS INTEGER) AS pos, d.hostname, r.beat_ts,
       (epoch_us(beat_ts) - epoch_us(older)) / 1e6 AS gap_s
FROM r JOIN datanodes d USING (host_id) WHERE pos <= 3
"""

CONTAINERS_WITH_HOSTS_SQL = """
SELECT c.container_id, c.app_id, c.queue, d.hostname, d.rack,
       (epoch_us(c.end_ts) - epoch_us(c.start_ts)) / 1e6 AS run_s
FROM yarn_containers c LEFT JOIN datanodes d USING (host_id)
"""

DATANODE_UPTIME_SPANS_SQL = """
WITH p AS (SELECT min(beat_ts) AS s, max(beat_ts) AS e FROM dn_heartbeats),
b AS (SELECT DISTINCT host_id, beat_ts FROM dn_heartbeats WHERE host_id IN (SELECT host_id FROM datanodes)),
n AS (SELECT *, lag(beat_ts) OVER w AS before, lead(beat_ts) OVER w AS after FROM b WINDOW w AS (PARTITION BY host_id ORDER BY beat_ts)),
edges AS (  -- the host is up from each first beat until 90 seconds after each last one
    SELECT host_id, beat_ts AS edge, 'up' AS state FROM n WHERE before IS NULL OR beat_ts - before > INTERVAL 90 SECOND
    UNION ALL SELECT host_id, beat_ts + INTERVAL 90 SECOND, 'down' FROM n WHERE after IS NULL OR after - beat_ts > INTERVAL 90 SECOND
    UNION ALL SELECT host_id, s, 'down' FROM datanodes, p WHERE s IS NOT NULL),
spans AS (SELECT host_id, edge AS span_start, least(coalesce(lead(edge) OVER (PARTITION BY host_id ORDER BY edge, state), e), e) AS span_end, state
          FROM edges, p)
SELECT * FROM spans WHERE span_start < span_end
"""

CONTAINER_NEIGHBOURS_SQL = """
WITH ran AS (SELECT * FROM yarn_containers WHERE end_ts IS NULL OR end_ts > start_ts)
SELECT a.container_id AS container_a, b.container_id AS container_b, a.host_id, a.app_id AS app_a, b.app_id AS app_b,
       greatest(a.start_ts, b.start_ts) AS shared_from, least(a.end_ts, b.end_ts) AS shared_to
FROM ran a JOIN ran b ON a.host_id = b.host_id AND a.container_id < b.container_id
 AND (b.end_ts IS NULL OR a.start_ts < b.end_ts) AND (a.end_ts IS NULL OR b.start_ts < a.end_ts)
"""

CONTAINER_HOST_BEATS_SQL = """
WITH p AS (SELECT DISTINCT c.container_id, c.host_id, h.beat_ts
           FROM yarn_containers c JOIN dn_heartbeats h ON h.host_id = c.host_id AND h.beat_ts >= c.start_ts
             AND (c.end_ts IS NULL OR h.beat_ts < c.end_ts)),
g AS (SELECT *, (epoch_us(beat_ts) - epoch_us(lag(beat_ts) OVER (PARTITION BY container_id ORDER BY beat_ts))) / 1e6 AS gap
      FROM p)
SELECT container_id, host_id, count(*) AS beats, min(beat_ts) AS first_beat_ts, max(beat_ts) AS last_beat_ts,
       coalesce(max(gap), 0.0) AS max_gap_s
FROM g GROUP BY container_id, host_id
"""

ALL_KNOWN_PATHS_SQL = """
SELECT path, 'listing' AS source FROM fs_files
UNION SELECT src_file, 'landing' FROM ticks_raw
UNION SELECT log_path, 'eventlog' FROM spark_log_lines
"""

HEARTBEAT_RECEIVE_LAG_SQL = """
SELECT host_id, count(*) AS beats,
       quantile_cont((epoch_us(recv_ts) - epoch_us(beat_ts)) / 1e6, 0.5) AS p50_lag_s,
       quantile_cont((epoch_us(recv_ts) - epoch_us(beat_ts)) / 1e6, 0.99) AS p99_lag_s,
       max((epoch_us(recv_ts) - epoch_us(beat_ts)) / 1e6) AS max_lag_s
FROM dn_heartbeats GROUP BY host_id
"""

_TABLE_RE = r"^(/.*?)((?:/[^/]*=[^/]*)*)/[^/]*$"

WAREHOUSE_INVENTORY_SQL = f"""
WITH f AS (SELECT regexp_extract(path, '{_TABLE_RE}', 1) AS table_path,
                  ltrim(regexp_extract(path, '{_TABLE_RE}', 2), '/') AS partition_path, length
           FROM fs_files WHERE path LIKE '/user/hive/warehouse/%' OR path LIKE '/datasets_processed/%')
SELECT table_path, partition_path, count(*) AS files, sum(length) AS bytes FROM f GROUP BY ALL
UNION ALL
SELECT table_path, NULL, count(*), sum(length) FROM f GROUP BY table_path
"""

NODE_LOSS_IMPACT_SQL = """
WITH beat AS (SELECT host_id, max(beat_ts) AS last_beat FROM dn_heartbeats GROUP BY host_id),
usable AS (SELECT host_id FROM datanodes JOIN beat USING (host_id)
           WHERE NOT decommissioned AND last_beat >= (SELECT max(beat_ts) FROM dn_heartbeats) - INTERVAL 90 SECOND),
size AS (SELECT file_id, block_id, max(num_bytes) AS bytes FROM block_reports GROUP BY ALL),
sole AS (SELECT file_id, block_id, any_value(host_id) AS host_id FROM block_reports
         WHERE state = 'FINALIZED' AND host_id IN (SELECT host_id FROM usable)
         GROUP BY file_id, block_id HAVING count(DISTINCT host_id) = 1),
lost AS (SELECT s.host_id, count(*) AS n, sum(bytes) AS bytes, count(DISTINCT file_id) AS files,
                count(DISTINCT file_id) FILTER (WHERE file_id IN (SELECT file_id FROM fs_files WHERE path LIKE '/datasets/%')) AS raw
         FROM sole s JOIN size USING (file_id, block_id) GROUP BY s.host_id)
SELECT host_id, hostname, coalesce(n, 0) AS sole_blocks, CAST(coalesce(bytes, 0) AS BIGINT) AS sole_bytes,
       coalesce(files, 0) AS files_lost, coalesce(raw, 0) AS raw_files_lost
FROM datanodes LEFT JOIN lost USING (host_id)
"""
