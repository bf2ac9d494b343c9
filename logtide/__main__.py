"""Standalone entry points for the layer jobs.

    python -m logtide raw-layer --log LOG_FOLDER --out CSV_FOLDER [--table NAME]
    python -m logtide cleansed-layer --raw RAW_CSV_FOLDER --out CSV_FOLDER [--table NAME]
    python -m logtide curated-layer --cleansed CLEANSED_CSV_FOLDER --out CSV_FOLDER [--table NAME]
    python -m logtide aggregate-layer --cleansed CLEANSED_CSV_FOLDER --per-device DIR --across DIR
    python -m logtide amplify --seed SEED_TABLE --out LOG_FOLDER --copies N [--seed-value S]
    python -m logtide stream JOB --landing FOLDER --out FOLDER --checkpoint FOLDER [--continuous]
    python -m logtide incremental-merge --lines LINES_TABLE --state FOLDER

``stream`` runs one streaming job (hourly-across, hourly-per-device,
raw-ingest, quarantine, late-arrivals, watermarked-hourly, dedup-watermark)
over a landing folder of Parquet line files; without ``--continuous`` it
processes what has arrived and stops, and a later run continues from the
checkpoint.

Run them with spark-submit on a cluster; paths may be any Hadoop-compatible
location.  Each job hands over to the next through headed CSV folders and
publishes a catalog table.  Existing output folders and tables are an error
unless ``--replace`` is given, in which case they are overwritten.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logtide.plans import layers
from logtide.plans.export import run_export
from logtide.plans.load_test import FILE_ORDER, run_amplify_log
from logtide.schemas import CLEANSED, RAW_TEXT
from logtide.sources.csv_files import read_csv
from logtide.sources.text_log import read_text_log
from logtide.streaming import jobs as streams
from logtide.streaming.incremental import HourlyMerge
from logtide.streaming.lines import line_stream

STREAM_JOBS = {
    "hourly-across": lambda lines, out, ck, **kw: streams.start_hourly_counts(lines, out, ck, False, **kw),
    "hourly-per-device": lambda lines, out, ck, **kw: streams.start_hourly_counts(lines, out, ck, True, **kw),
    "raw-ingest": streams.start_raw_layer_ingest,
    "quarantine": lambda lines, out, ck, **kw: streams.start_unparsed_quarantine(lines, f"{out}/quarantine", f"{out}/good", ck, **kw),
    "late-arrivals": streams.start_late_arrivals,
    "watermarked-hourly": streams.start_watermarked_hourly_counts,
    "dedup-watermark": streams.start_dedup_within_lateness,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logtide")
    parser.add_argument("--replace", action="store_true", help="overwrite existing outputs")
    jobs = parser.add_subparsers(dest="job", required=True)
    raw = jobs.add_parser("raw-layer", help="text log -> raw layer")
    raw.add_argument("--log", required=True, help="folder of text log files")
    raw.add_argument("--out", required=True, help="folder for the headed CSV files")
    raw.add_argument("--table", default=layers.RAW_TABLE)
    raw.add_argument("--csv-files", choices=("one", "many"), default="many",
                     help="one CSV file per task (default), or a single one for small logs")
    cleansed = jobs.add_parser("cleansed-layer", help="raw layer -> cleansed layer")
    cleansed.add_argument("--raw", required=True, help="raw-layer CSV folder")
    cleansed.add_argument("--out", required=True)
    cleansed.add_argument("--table", default=layers.CLEANSED_TABLE)
    cleansed.add_argument("--csv-files", choices=("one", "many"), default="many")
    curated = jobs.add_parser("curated-layer", help="cleansed layer -> curated layer")
    curated.add_argument("--cleansed", required=True, help="cleansed-layer CSV folder")
    curated.add_argument("--out", required=True)
    curated.add_argument("--table", default=layers.CURATED_TABLE)
    agg = jobs.add_parser("aggregate-layer", help="cleansed layer -> hourly aggregates")
    agg.add_argument("--cleansed", required=True, help="cleansed-layer CSV folder")
    agg.add_argument("--per-device", required=True)
    agg.add_argument("--across", required=True)
    agg.add_argument("--per-device-table", default=layers.PER_DEVICE_TABLE)
    agg.add_argument("--across-table", default=layers.ACROSS_DEVICES_TABLE)
    amp = jobs.add_parser("amplify", help="sample log -> amplified load-test log")
    amp.add_argument("--seed", required=True, help="Parquet sample log with line_no and value")
    amp.add_argument("--out", required=True, help="text log folder to append to")
    amp.add_argument("--copies", type=int, default=3)
    amp.add_argument("--seed-value", type=int, default=42)
    amp.add_argument("--table", default="amplified_log")
    export = jobs.add_parser("export", help="log folder -> request table without client addresses and query strings")
    export.add_argument("--log", required=True, help="folder of text logs")
    export.add_argument("--out", required=True)
    export.add_argument("--secret-file", required=True, help="file whose text keys the client pseudonyms")
    stream = jobs.add_parser("stream", help="run a streaming job over a landing folder")
    stream.add_argument("name", choices=sorted(STREAM_JOBS))
    stream.add_argument("--landing", required=True, help="folder the collector drops Parquet line files into")
    stream.add_argument("--out", required=True, help="result folder")
    stream.add_argument("--checkpoint", required=True, help="checkpoint folder of this job")
    stream.add_argument("--files-per-batch", type=int, default=8)
    stream.add_argument("--continuous", action="store_true", help="keep running, one batch a minute")
    merge = jobs.add_parser("incremental-merge", help="fold pending receive days into the hourly table")
    merge.add_argument("--lines", required=True, help="Parquet table of collected lines")
    merge.add_argument("--state", required=True, help="state folder of the merge")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"logtide-{args.job}").getOrCreate()
    if args.job == "raw-layer":
        lines = read_text_log(spark, args.log)
        out = layers.run_raw_layer(
            lines, args.out, args.table, id_col="row_id", order_by=FILE_ORDER,
            single_csv=args.csv_files == "one", replace=args.replace,
        )
        print(f"{args.table}: {out.row_count.first()[0]} rows")
    elif args.job == "cleansed-layer":
        out = layers.run_cleansed_layer(
            read_csv(spark, args.raw, RAW_TEXT), args.out, args.table,
            single_csv=args.csv_files == "one", replace=args.replace,
        )
        print(f"{args.table}: {out.row_count.first()[0]} rows")
    elif args.job == "curated-layer":
        out = layers.run_curated_layer(
            read_csv(spark, args.cleansed, CLEANSED), args.out, args.table, replace=args.replace
        )
        print(f"{args.table}: {out.row_count.first()[0]} rows")
    elif args.job == "aggregate-layer":
        out = layers.run_aggregate_layer(
            read_csv(spark, args.cleansed, CLEANSED),
            args.per_device, args.across, args.per_device_table, args.across_table,
            replace=args.replace,
        )
        print(f"{args.per_device_table}: {out.per_device.row_count.first()[0]} rows")
        print(f"{args.across_table}: {out.across_devices.row_count.first()[0]} rows")
    elif args.job == "export":
        with open(args.secret_file, encoding="utf-8") as file:
            secret = file.read().strip()
        lines = read_text_log(spark, args.log)
        print(f"{args.out}: {run_export(lines, args.out, secret, 'row_id', FILE_ORDER, args.replace).count()} rows")
    elif args.job == "stream":
        lines = line_stream(spark, args.landing, args.files_per_batch)
        query = STREAM_JOBS[args.name](lines, args.out, args.checkpoint, available_now=not args.continuous)
        query.awaitTermination()
    elif args.job == "incremental-merge":
        merge = HourlyMerge(spark, args.state)
        table = merge.apply_pending(spark.read.parquet(args.lines))
        print(f"hourly table: {table.count()} rows after {len(merge.ledger())} days")
    elif args.job == "amplify":
        seed = spark.read.parquet(args.seed).select("line_no", "value")
        rows = run_amplify_log(seed, args.out, args.table, args.copies, args.seed_value, replace=args.replace)
        print(f"{args.table}: {rows.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
