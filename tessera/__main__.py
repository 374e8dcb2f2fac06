"""Command line for the file-to-file jobs, for use with spark-submit or ``python -m tessera``.

Examples::

    spark-submit tessera/__main__.py word-count --input /data/plays --output /out/word-count
    python -m tessera top-words --input /data/plays --output /out/top --tokenizer letters --block
    python -m tessera people-city --input /data/pessoas --output /out/cidades
    python -m tessera json-export --url jdbc:postgresql://db/app --query "SELECT nome, cpf FROM clientes" \\
        --user app --password-env DB_PASSWORD --output /out/clientes
    python -m tessera stream-word-count --messages /landing/messages --output /out/windows \\
        --state /state/windows --checkpoint /checkpoints/windows --delay 30
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    from pyspark import SparkConf

    builder = SparkSession.builder.appName("tessera")
    if SparkConf().get("spark.master", "local[*]").startswith("local"):
        builder = builder.master(SparkConf().get("spark.master", "local[*]")).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description="Text and record jobs on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)

    wc = jobs.add_parser("word-count", help="('word', n) line per space token")
    wc.add_argument("--input", required=True)
    wc.add_argument("--output", required=True)
    wc.add_argument("--debug", action="store_true", help="log every (word, n) pair")
    wc.add_argument("--overwrite", action="store_true")

    top = jobs.add_parser("top-words", help="the k most frequent words as 'word: n' lines")
    top.add_argument("--input", required=True)
    top.add_argument("--output", required=True)
    top.add_argument("--tokenizer", default="apostrophe", help="space, apostrophe, contraction, letters or jvm")
    top.add_argument("-k", type=int, default=5)
    top.add_argument("--block", action="store_true", help="write one text block instead of lines")
    top.add_argument("--overwrite", action="store_true")

    city = jobs.add_parser("people-city", help="distinct cities, record dump and quarantine of person files")
    city.add_argument("--input", required=True)
    city.add_argument("--output", required=True)
    city.add_argument("--overwrite", action="store_true")

    export = jobs.add_parser("json-export", help="a JDBC query as one JSON array per line")
    export.add_argument("--url", required=True)
    export.add_argument("--query", required=True)
    export.add_argument("--output", required=True)
    export.add_argument("--driver")
    export.add_argument("--user")
    export.add_argument("--password-env", help="name of the environment variable holding the password")
    export.add_argument("--debug", action="store_true")

    stream = jobs.add_parser("stream-word-count", help="windowed word counts of a message folder, late rows dropped")
    stream.add_argument("--messages", required=True, help="folder of landed messages (Parquet)")
    stream.add_argument("--output", required=True)
    stream.add_argument("--state", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--payload", default="data")
    stream.add_argument("--event-time", default="publish_ts")
    stream.add_argument("--arrival-time", default="ingest_ts")
    stream.add_argument("--delay", type=float, default=0.0, help="watermark delay in seconds")
    stream.add_argument("--window", type=int, default=10, help="window length in seconds")
    stream.add_argument("--once", action="store_true", help="process what is available as whole arrivals, then stop; later input must have arrived later")
    stream.add_argument("--debug", action="store_true", help="log every closed (window, word, n)")

    args = parser.parse_args(argv)
    spark = _session()

    if args.job == "word-count":
        from tessera.plans.jobs import run_word_count

        run_word_count(spark, args.input, args.output, debug=args.debug, overwrite=args.overwrite)
    elif args.job == "top-words":
        from tessera.plans.jobs import run_top_words

        tokenizer = args.tokenizer
        if tokenizer == "jvm":
            from tessera.functions.udf import register_jvm_tokenizer

            tokenizer = register_jvm_tokenizer(spark)
        run_top_words(spark, args.input, args.output, tokenizer, args.k, args.block, args.overwrite)
    elif args.job == "people-city":
        from tessera.plans.jobs import run_people_city_job

        run_people_city_job(spark, args.input, args.output, args.overwrite).show(truncate=False)
    elif args.job == "json-export":
        from tessera.plans.registry import json_export

        password = os.environ.get(args.password_env) if args.password_env else None
        json_export(spark, args.url, args.query, args.output, args.user, password, args.driver, args.debug)
    elif args.job == "stream-word-count":
        from tessera.sources.messages import read_message_stream
        from tessera.streaming.arrival import late_rows, start_arrival_word_count

        messages = read_message_stream(
            spark, args.messages, "parquet", args.payload, args.event_time, keep=[args.arrival_time]
        )
        query = start_arrival_word_count(
            messages, args.output, args.state, args.checkpoint, args.window, args.delay,
            arrival_col=args.arrival_time, available_now=args.once, debug=args.debug,
            whole_arrivals=args.once,
        )
        query.awaitTermination()
        print(f"late rows dropped: {late_rows(spark, args.state)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
