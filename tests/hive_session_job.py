"""Run the Hive-format and Hive-function jobs in a session with Hive support.

Started as a separate process by the tests: Hive support can only be chosen when
a session is created.  The metastore is embedded Derby inside this process, kept
under the work folder given on the command line.
"""

import json
import os
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)


def main() -> None:
    data_dir, work = sys.argv[1], sys.argv[2]
    from pyspark.sql import SparkSession

    from lakeshore.plans import catalog
    from lakeshore.session import DEFAULT_CONF
    builder = (SparkSession.builder.master("local[2]").appName("lakeshore-hive")
               .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
               .config("spark.hadoop.javax.jdo.option.ConnectionURL",
                       f"jdbc:derby:;databaseName={os.path.join(work, 'metastore')};create=true")
               .config("spark.sql.shuffle.partitions", "4"))
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    spark = builder.enableHiveSupport().getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    formats = [r.asDict() for r in catalog.hive_format_tables(spark, data_dir).collect()]
    transformed = catalog.hive_udf_transform(spark, data_dir)
    hex_ok = transformed.filter("tick_hex IS NULL").count() == 0
    print(json.dumps({"formats": formats, "transform_rows": transformed.count(), "hex_ok": hex_ok}))
    spark.stop()


if __name__ == "__main__":
    main()
