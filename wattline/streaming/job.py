"""Command-line ingest job: ``spark-submit --py-files wattline.zip wattline/streaming/job.py --output ... --checkpoint ...``.

Runs until stopped, appending every message of the topic to the partitioned readings
table.  The Kafka connector must be on the classpath (``--packages`` with the
``spark-sql-kafka`` artifact matching the Spark version).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from wattline.schema import DEFAULT_TOPIC
from wattline.sources.broker import DEFAULT_SERVERS
from wattline.streaming.ingest import DEFAULT_TRIGGER, start_kafka_ingest


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Ingest meter-line messages into the readings table.")
    parser.add_argument("--output", required=True, help="folder of the partitioned readings table")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder paired with --output")
    parser.add_argument("--servers", default=DEFAULT_SERVERS, help="Kafka bootstrap servers")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--trigger", default=DEFAULT_TRIGGER, help="micro-batch interval, e.g. '10 seconds'")
    parser.add_argument("--max-per-trigger", type=int, default=None, help="ceiling on messages per micro-batch")
    parser.add_argument("--min-partitions", type=int, default=None, help="tasks to split the topic over")
    parser.add_argument("--files-per-month", type=int, default=None, help="cluster each batch into this many files per month")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("meter-ingest").getOrCreate()
    query = start_kafka_ingest(
        spark,
        args.output,
        args.checkpoint,
        servers=args.servers,
        topic=args.topic,
        trigger=args.trigger,
        max_per_trigger=args.max_per_trigger,
        min_partitions=args.min_partitions,
        files_per_month=args.files_per_month,
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
