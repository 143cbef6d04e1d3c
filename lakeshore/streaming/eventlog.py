"""Event-log lines parsed as they arrive, like a history service rescanning logs.

Each micro-batch writes its task rows and per-log unparsable-line counts into its
own batch directory (rewritten whole on replay), and the checkpoint records which
line files were consumed, so after a restart no line is parsed twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.plans.eventlog import parse_lines, task_table
from lakeshore.sources.schemas import SPARK_LOG_LINES
from lakeshore.streaming.sinks import run_available_now
from lakeshore.streaming.ticks import batch_dir, read_batches

TASK_SCHEMA = T.StructType([
    T.StructField("app_id", T.StringType()), T.StructField("stage_id", T.IntegerType()),
    T.StructField("stage_attempt", T.IntegerType()), T.StructField("task_id", T.LongType()),
    T.StructField("host", T.StringType()), T.StructField("launch_ts", T.TimestampType()),
    T.StructField("finish_ts", T.TimestampType()), T.StructField("failed", T.BooleanType()),
    T.StructField("run_ms", T.LongType()), T.StructField("spill_bytes", T.LongType()),
    T.StructField("shuffle_write_bytes", T.LongType())])

BAD_SCHEMA = T.StructType([T.StructField("log_path", T.StringType()), T.StructField("bad_lines", T.LongType())])


#: Logs are many and small, so a micro-batch is bounded by the size of its files, not by their number.
BYTES_PER_TRIGGER = 256 << 20


def log_line_stream(spark: SparkSession, lines_dir: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    return (spark.readStream.schema(SPARK_LOG_LINES).option("maxBytesPerTrigger", bytes_per_trigger)
            .parquet(lines_dir))


def eventlog_tasks_stream(spark: SparkSession, lines_dir: str, work: str) -> DataFrame:
    tasks_dir, bad_dir = f"{work}/tasks", f"{work}/bad_lines"

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).cache()
        task_table(parsed).write.mode("overwrite").parquet(batch_dir(tasks_dir, batch_id))
        (parsed.groupBy("log_path").agg(F.count_if(~F.col("valid")).alias("bad_lines"))
               .write.mode("overwrite").parquet(batch_dir(bad_dir, batch_id)))
        parsed.unpersist()

    q = (log_line_stream(spark, lines_dir).writeStream.foreachBatch(apply)
         .option("checkpointLocation", f"{work}/ckpt_eventlog"))
    run_available_now(q)
    return read_batches(spark, tasks_dir, TASK_SCHEMA)


def unparsable_lines_per_log(spark: SparkSession, work: str) -> DataFrame:
    bad = read_batches(spark, f"{work}/bad_lines", BAD_SCHEMA)
    return bad.groupBy("log_path").agg(F.sum("bad_lines").alias("bad_lines"))
