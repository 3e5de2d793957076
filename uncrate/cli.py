"""Command line for the jobs that read folder trees. Cluster settings come from ``spark-submit`` or Spark's defaults."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from uncrate.functions.paths import get_top_folder
from uncrate.jobs import exports, ingest, transactions, updates
from uncrate.session import build_session
from uncrate.sinks.tables import Layout
from uncrate.sources.dicom import DEFAULT_KEY_FILTER, ScanOptions, list_image_files
from uncrate.sources.dictionary import StandardDictionary, load_dictionary
from uncrate.sources.files import list_files
from uncrate.sources.synthetic import DEFAULT_SEED
from uncrate.streaming.target import StreamTarget
from uncrate.streaming.text import start_text_export


def _scan_options(spark: SparkSession, args: argparse.Namespace) -> ScanOptions:
    extra_tags = (
        load_dictionary(spark.read.parquet(args.dictionary))
        if args.dictionary
        else None
    )
    return ScanOptions(
        not args.tolerant, args.tasks, args.key_filter, StandardDictionary(extra_tags)
    )


def _resolve_collection(args: argparse.Namespace) -> Column | str | None:
    return (
        get_top_folder(F.col("zipfile"))
        if args.collection_by_folder
        else args.collection
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    layout = Layout(args.format, args.partition_by)
    report = ingest.ingest_and_report(
        spark, args.root, args.table, _scan_options(spark, args), layout
    )
    report.totals.show(truncate=False)
    report.ranking.show(truncate=False)


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    files = list_image_files(spark, args.root, base=args.root)
    layout = Layout(args.format, args.partition_by)
    ingest.load_table(
        files, args.table, _scan_options(spark, args), layout, _resolve_collection(args)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    files = list_image_files(spark, args.root, base=args.root)
    updates.ingest_incrementally(
        files,
        args.table,
        args.quarantine,
        _scan_options(spark, args),
        _resolve_collection(args),
    )


def _ingest_frames(spark: SparkSession, args: argparse.Namespace) -> None:
    files = list_image_files(spark, args.root, base=args.root)
    ingest.ingest_frames(files, args.table, args.quarantine, _scan_options(spark, args))


def _ingest_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest.ingest_logs(
        list_files(spark, args.root, base=args.root), args.table, args.quarantine
    )


def _repack(spark: SparkSession, args: argparse.Namespace) -> None:
    files = list_image_files(spark, args.root, "*.{zip,dcm}", base=args.root)
    exports.repack_by_series(
        files, args.folder, args.quarantine, _scan_options(spark, args), args.mode
    )


def _export_headers(spark: SparkSession, args: argparse.Namespace) -> None:
    exports.export_headers(
        spark, args.root, args.folder, _scan_options(spark, args), args.mode
    )


def _extract_images(spark: SparkSession, args: argparse.Namespace) -> None:
    files = list_image_files(spark, args.root, base=args.root)
    exports.extract_images(
        files,
        args.folder,
        _scan_options(spark, args),
        args.modality,
        args.max_thickness,
        args.mode,
    )


def _export_text(spark: SparkSession, args: argparse.Namespace) -> None:
    exports.export_text(spark, args.root, args.folder, args.tasks, args.mode)


def _watch_text(spark: SparkSession, args: argparse.Namespace) -> None:
    start_text_export(
        spark, args.root, StreamTarget(args.folder, args.checkpoint, args.interval)
    ).awaitTermination()


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    transactions.generate_to_csv(
        spark, args.rows, args.folder, args.tasks, args.seed, args.end_date, args.mode
    )


def _build_parser() -> argparse.ArgumentParser:
    tasks, scan, layout, collection, overwrite = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    tasks.add_argument(
        "--tasks",
        type=int,
        help="the most tasks to use; by default this follows from the input",
    )
    scan.add_argument(
        "--tolerant", action="store_true", help="skip damaged input instead of failing"
    )
    scan.add_argument(
        "--key-filter",
        default=DEFAULT_KEY_FILTER,
        help="header keys to leave out (%(default)s)",
    )
    scan.add_argument(
        "--dictionary",
        help="a Parquet table (tag, vr) of further tags, for images in implicit VR",
    )
    layout.add_argument(
        "--format",
        help="the table's file format; by default its present one, or parquet",
    )
    layout.add_argument(
        "--partition-by",
        nargs="*",
        metavar="COLUMN",
        help="such as collection or archive_bucket_1024",
    )
    collection.add_argument(
        "--collection", help="the collection to file the new rows under"
    )
    collection.add_argument(
        "--collection-by-folder",
        action="store_true",
        help="file them under their top folder instead",
    )
    overwrite.add_argument(
        "--overwrite",
        dest="mode",
        action="store_const",
        const="overwrite",
        default="errorifexists",
        help="replace whatever the output folder holds",
    )

    parser = argparse.ArgumentParser(prog="uncrate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name, handler, help_text, positionals, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        for positional in positionals.split():
            subparser.add_argument(positional)
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "ingest",
        _ingest,
        "rebuild a header table from zipped images",
        "root table",
        tasks,
        scan,
        layout,
    )
    add_command(
        "reload",
        _reload,
        "replace a table's rows, keeping its layout",
        "root table",
        tasks,
        scan,
        layout,
        collection,
    )
    add_command(
        "refresh",
        _refresh,
        "load new and changed archives",
        "root table quarantine",
        tasks,
        scan,
        collection,
    )
    add_command(
        "ingest-frames",
        _ingest_frames,
        "save the frames of zipped images",
        "root table quarantine",
        tasks,
        scan,
    )
    add_command(
        "ingest-logs",
        _ingest_logs,
        "save the events of zipped transfer logs",
        "root table quarantine",
    )
    add_command(
        "repack",
        _repack,
        "write one archive per series",
        "root folder quarantine",
        tasks,
        scan,
        overwrite,
    )
    add_command(
        "export-headers",
        _export_headers,
        "write image headers as CSV",
        "root folder",
        tasks,
        scan,
        overwrite,
    )
    extract = add_command(
        "extract-images",
        _extract_images,
        "unzip thin slices",
        "root folder",
        tasks,
        scan,
        overwrite,
    )
    extract.add_argument("--modality", default="CT")
    extract.add_argument(
        "--max-thickness", type=float, default=2.5, help="in millimetres (%(default)s)"
    )
    add_command(
        "export-text",
        _export_text,
        "unzip text as labelled lines",
        "root folder",
        tasks,
        overwrite,
    )
    watch = add_command(
        "watch-text",
        _watch_text,
        "unzip the text of new archives only",
        "root folder checkpoint",
    )
    watch.add_argument(
        "--interval", help='keep running and look this often, as in "1 minute"'
    )
    generate = add_command(
        "generate",
        _generate,
        "write synthetic transactions as CSV",
        "folder",
        tasks,
        overwrite,
    )
    generate.add_argument("--rows", type=int, required=True)
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)
    generate.add_argument(
        "--end-date", type=dt.date.fromisoformat, help="yyyy-mm-dd; by default tomorrow"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("uncrate").setLevel(logging.INFO)
    args.run(build_session(), args)
