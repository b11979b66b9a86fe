"""Run one ride stream job: ``python -m farebox.streaming [--metrics | --mirror | --quarantine] ...``.

Exactly one job runs per process; with no flag the mirror runs. Offsets
and state are kept in ``--checkpoint-location``, so rerunning the same command
resumes where the last run stopped. Settings of the topic sink follow as
``--sink-option NAME=VALUE``, e.g. ``--sink-option kafka.batch.size=250``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from farebox.streaming.jobs import start_metrics, start_mirror, start_quarantine


def setting(text: str) -> tuple[str, str]:
    """``NAME=VALUE``."""
    name, equals, value = text.partition("=")
    if not (name and equals):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farebox.streaming")
    group = parser.add_mutually_exclusive_group()
    group.add_argument("--metrics", action="store_true", help="count rides per window and pickup location")
    group.add_argument("--mirror", action="store_true", help="copy rides re-keyed by pickup location (default)")
    group.add_argument("--quarantine", action="store_true", help="copy messages that don't decode in full, with the reason")
    parser.add_argument("--checkpoint-location", required=True)
    parser.add_argument("--source", help="folder of envelope Parquet files when no Kafka is used")
    parser.add_argument("--topic-root", help="folder that holds output topics when no Kafka is used")
    parser.add_argument("--bootstrap-servers", help="Kafka bootstrap servers")
    parser.add_argument("--sink-option", type=setting, action="append", default=[], metavar="NAME=VALUE", help="further setting of the Kafka sink; may be repeated")
    parser.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    args = parser.parse_args(argv)
    if not (args.bootstrap_servers or args.source and args.topic_root):
        parser.error("give --bootstrap-servers, or --source and --topic-root")
    if args.sink_option and not args.bootstrap_servers:
        parser.error("--sink-option needs --bootstrap-servers")

    spark = SparkSession.builder.appName("farebox-streaming").getOrCreate()
    start = start_metrics if args.metrics else start_quarantine if args.quarantine else start_mirror
    query = start(
        spark,
        args.source,
        args.checkpoint_location,
        topic_root=args.topic_root,
        bootstrap_servers=args.bootstrap_servers,
        available_now=args.available_now,
        sink_options=dict(args.sink_option),
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
