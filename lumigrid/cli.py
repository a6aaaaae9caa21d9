"""Build light tables and point-spread functions from simulated detector runs."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lumigrid import plans
from lumigrid.configuration import parse_settings, get_default_settings, read_settings
from lumigrid.plans import conversion, release, stored_products, stored_runs
from lumigrid.plans.intake import RunWarehouse
from lumigrid.session import get_spark_session
from lumigrid.settings import PRODUCTS
from lumigrid.sources.event_buckets import EventBuckets
from lumigrid.sources.hdf5 import require_h5py
from lumigrid.sources.keyed_store import KeyedStore
from lumigrid.sources.products import read_product
from lumigrid.sources.retention import ProductVersions
from lumigrid.sources.run_archive import RunArchive
from lumigrid.sources.run_folders import RunLayout
from lumigrid.sources.schemas import RUN_TABLES
from lumigrid.sources.tables import Tables
from lumigrid.sources.versions import VersionedFolder
from lumigrid.streaming import arrivals, light_table, moments, retraction
from lumigrid.streaming.deliveries import read_file_stream

# Maps each streaming job to its entry point and the source tables it consumes.
STREAMS = {
    "moments": (moments.follow_moments, "moment_rows"),
    "redone_tasks": (retraction.follow_redone_tasks, "moment_batches", "moment_rows"),
    "light_table": (light_table.follow_light_table, "sns_response"),
    "psf": (arrivals.follow_psf, "run_files"),
    "production_progress": (arrivals.follow_production_progress, "run_files"),
    "cell_readiness": (arrivals.follow_cell_readiness, "run_files"),
}
# Stores a job can read runs from instead of the input directory, and the command that writes each.
RUN_STORE_TYPES = {
    "warehouse": (RunWarehouse, "ingest"),
    "archive": (RunArchive, "load or archive"),
    "buckets": (EventBuckets, "bucket"),
}

_MAX_DISPLAY_ROWS = 50


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the functions in ``lumigrid.plans`` that take ``spark`` and ``data_dir`` first."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs


def _list_jobs(args: argparse.Namespace) -> None:
    """List the batch jobs."""
    for name, job in batch_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _parse_job_options(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` job options, reading values as JSON and falling back to plain text."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    defaults.pop("output_dir", None)
    options = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(
                f"{name!r} is not among this job's parameters: {list(defaults)}"
            )
        try:
            value = json.loads(raw_value)
        except ValueError:
            value = raw_value
        if name == "settings":
            value = parse_settings(value)
        elif is_dataclass(defaults[name]):
            value = replace(defaults[name], **value)
        options[name] = value
    return options


def _create_run_ids_df(spark: SparkSession, run_ids: Sequence[int]) -> DataFrame:
    return spark.createDataFrame([(run_id,) for run_id in run_ids], "file_id bigint")


def _load_tables(args: argparse.Namespace) -> Tables:
    tables = Tables(get_spark_session(), args.input)
    if args.runs:
        if not args.archive:
            raise ValueError("--runs needs the index of an --archive")
        run_ids_df = _create_run_ids_df(tables.spark, args.runs)
        return RunArchive(tables.spark, args.archive).as_tables(tables, run_ids_df)
    for option, (store_cls, _) in RUN_STORE_TYPES.items():
        if path := getattr(args, option):
            return store_cls(tables.spark, path).as_tables(tables)
    return tables


def _run(args: argparse.Namespace) -> None:
    """Run one batch job and show the first rows of its result."""
    job = batch_jobs()[args.job]
    options = _parse_job_options(job, args.set)
    tables = _load_tables(args)
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(tables.spark, tables, output_dir=args.output, **options)
    else:
        result_df = job(tables.spark, tables, **options)
        if args.output:
            folder = VersionedFolder(tables.spark, f"{args.output}/{args.job}")
            folder.commit({"table": result_df})
            result_df = folder.read("table")
    result_df.show(_MAX_DISPLAY_ROWS)


def _build(args: argparse.Namespace) -> int:
    """Build a release or resume an interrupted one. Exits with 1 if a product is rejected."""
    if args.settings and (args.detector or args.signal):
        raise ValueError("a settings file names its own detectors and signals")
    default_settings = [
        get_default_settings(detector, signal)
        for detector, signal in (
            PRODUCTS if args.detector or args.signal else release.RELEASE
        )
        if args.detector in (None, detector) and args.signal in (None, signal)
    ]
    requested = read_settings(args.settings) if args.settings else default_settings
    tables = _load_tables(args)
    published = release.build_release(tables, args.output, requested, args.restart)
    summary_df = release.release_summary(tables.spark, args.output, published)
    summary_df.select("product", "table_rows").distinct().orderBy("product").show(
        truncate=False
    )
    return 0 if published == requested else 1


def _check(args: argparse.Namespace) -> None:
    """Show the range and the missing values of each column of a published product."""
    profile_df = stored_products.check_product(
        get_spark_session(), args.product, args.member
    )
    profile_df.orderBy("column_name").show(_MAX_DISPLAY_ROWS)


def _compare(args: argparse.Namespace) -> None:
    """Show how each column changed between two published products."""
    diff_df = stored_products.compare_products(
        get_spark_session(), args.old, args.new, args.member
    )
    diff_df.orderBy("column_name").show(_MAX_DISPLAY_ROWS)


def _maps(args: argparse.Namespace) -> None:
    """Show a published light table by PMT and cell, with each PMT's position."""
    sensors_df = Tables(get_spark_session(), args.input)["sensors"]
    maps_df = stored_products.product_maps(
        sensors_df, args.product, args.pmt, args.height
    )
    if args.output:
        VersionedFolder(sensors_df.sparkSession, args.output).commit({"table": maps_df})
    maps_df.show(_MAX_DISPLAY_ROWS)


def _ingest(args: argparse.Namespace) -> None:
    """Load new run files into a warehouse of validated tables."""
    tables = Tables(get_spark_session(), args.input)
    warehouse = RunWarehouse(tables.spark, args.output)
    if args.root:
        sources = dict.fromkeys(RUN_TABLES, args.sources)
        layout = RunLayout(args.root)
    else:
        sources = {t: [f"{src}/{t}" for src in args.sources] for t in RUN_TABLES}
        layout = None
    warehouse.ingest(tables["run_files"], sources, layout)
    if args.recheck:
        warehouse.recheck(tables["run_files"])
    warehouse.report().orderBy("table_name", "status").show(_MAX_DISPLAY_ROWS)


def _load(args: argparse.Namespace) -> None:
    """Load run files into an archive, identifying each run by its path alone."""
    tables = Tables(get_spark_session(), args.input)
    layout = RunLayout(args.root)
    summary_df = stored_runs.load_by_path(
        tables, args.paths or [args.root], layout, args.output
    )
    summary_df.orderBy("file_path").show(_MAX_DISPLAY_ROWS, truncate=False)


def _archive(args: argparse.Namespace) -> None:
    """Add the listed runs of the input tables to an archive."""
    tables = Tables(get_spark_session(), args.input)
    archive = RunArchive(tables.spark, args.output)
    archive.load_tables(
        tables, _create_run_ids_df(tables.spark, args.redo) if args.redo else None
    )
    archive.runs().groupBy("production").count().orderBy("production").show(
        _MAX_DISPLAY_ROWS
    )


def _withdraw(args: argparse.Namespace) -> None:
    """Remove runs from an archive and exclude them from future loads."""
    archive = RunArchive(get_spark_session(), args.archive)
    runs_df = archive.runs()
    matched_df = runs_df.filter(runs_df.file_path.isin(args.paths))
    if unknown_paths := set(args.paths) - {
        run.file_path for run in matched_df.collect()
    }:
        raise ValueError(f"{args.archive} holds no runs at {sorted(unknown_paths)}")
    archive.withdraw(matched_df)


def _bucket(args: argparse.Namespace) -> None:
    """Bucket a production's new runs by event so that later jobs avoid shuffling the readings."""
    tables = _load_tables(args)
    store = EventBuckets(tables.spark, args.output)
    layout = {"buckets": args.count} | ({"summed": True} if args.summed else {})
    (store.write if args.replace else store.add)(tables, args.production, **layout)


def _print_unused_folders(folders: Sequence[str]) -> None:
    print(
        f"{len(folders)} folders are no longer read, and are yours to remove",
        file=sys.stderr,
    )
    for folder in folders:
        print(folder)


def _compact(args: argparse.Namespace) -> None:
    """Compact an archive, warehouse or keyed aggregate store, and list the superseded folders."""
    spark = get_spark_session()
    if (store := RunArchive(spark, args.store)).exists():
        store.compact(args.everything)
    else:
        if not (store := RunWarehouse(spark, args.store)).exists():
            store = KeyedStore.open(spark, args.store)
        store.compact()
    _print_unused_folders(store.unused_folders())


def _versions(args: argparse.Namespace) -> None:
    """Apply any requested pins and unpins, then list a product's versions."""
    versions = ProductVersions(get_spark_session(), args.product)
    for version in args.pin:
        versions.pin(version)
    for version in args.unpin:
        versions.unpin(version)
    for version, status in versions.statuses().items():
        print(f"{version:<8} {status}")


def _show(args: argparse.Namespace) -> None:
    """Show the first rows of a published product, optionally at an earlier version."""
    read_product(get_spark_session(), args.product, args.member, args.version).show(
        _MAX_DISPLAY_ROWS
    )


def _retire(args: argparse.Namespace) -> None:
    """Expire a product's old versions and uncommitted drafts, and list their folders."""
    _print_unused_folders(
        ProductVersions(get_spark_session(), args.product).clean_up(args.keep)
    )


def _follow(args: argparse.Namespace) -> None:
    """Run a streaming job that merges a folder's pending files into a stored table."""
    job, *table_names = STREAMS[args.stream]
    options = _parse_job_options(job, args.set)
    tables = _load_tables(args)

    def read_stream(table_name: str) -> DataFrame:
        source_dir = (
            f"{args.inbox}/{table_name}" if len(table_names) > 1 else args.inbox
        )
        return read_file_stream(
            tables.spark, source_dir, table_name, args.files_per_delivery
        )

    job(*map(read_stream, table_names), tables, args.output, **options).show(
        _MAX_DISPLAY_ROWS
    )


def _convert(args: argparse.Namespace) -> None:
    """Convert the listed HDF5 run files into the five run tables."""
    require_h5py()
    run_files_df = Tables(get_spark_session(), args.input)["run_files"]
    conversion.convert_hdf5_runs(run_files_df, args.output).show(_MAX_DISPLAY_ROWS)


def _export(args: argparse.Namespace) -> None:
    """Write a published product as an HDF5 file."""
    conversion.export_product(get_spark_session(), args.product, args.file)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lumigrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    def add_io_command(
        name: str, handler: Callable, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=needs_output, help="the folder to store results in"
        )
        return subparser

    add_command("jobs", _list_jobs)
    run = add_io_command("run", _run, needs_output=False)
    run.add_argument(
        "job", choices=sorted(batch_jobs()), metavar="job", help="see: lumigrid jobs"
    )

    build = add_io_command("build", _build)
    build.add_argument(
        "--detector", choices=sorted({detector for detector, _ in PRODUCTS})
    )
    build.add_argument("--signal", choices=sorted({signal for _, signal in PRODUCTS}))
    build.add_argument(
        "--settings", help="a JSON file that describes the products to build"
    )
    build.add_argument(
        "--restart", action="store_true", help="keep nothing of a stopped build"
    )

    check = add_command("check", _check)
    compare = add_command("compare", _compare)
    check.add_argument("product", help="the product's folder")
    compare.add_argument("old", help="the earlier product's folder")
    compare.add_argument("new", help="the later product's folder")
    maps = add_io_command("maps", _maps, needs_output=False)
    maps.add_argument("product", help="the product's folder")
    maps.add_argument("--pmt", type=int, help="default: all")
    maps.add_argument("--height", type=float, help="default: all layers")

    ingest = add_io_command("ingest", _ingest)
    ingest.add_argument(
        "sources", nargs="+", help="folders with one subfolder per run table"
    )
    ingest.add_argument(
        "--root", help="take any folders or files below this, as load does"
    )
    ingest.add_argument(
        "--recheck", action="store_true", help="then judge the quarantine again"
    )

    load = add_io_command("load", _load)
    load.add_argument("root", help="the folder from which the listed paths start")
    load.add_argument(
        "paths", nargs="*", help="folders and files below it; default: all"
    )
    archive = add_io_command("archive", _archive)
    archive.add_argument("--redo", type=int, nargs="+", help="read these runs again")
    withdraw = add_command("withdraw", _withdraw)
    withdraw.add_argument("archive", help="the archive's folder")
    withdraw.add_argument("paths", nargs="+", help="the runs' listed paths")
    bucket = add_io_command("bucket", _bucket)
    bucket.add_argument("production")
    bucket.add_argument("--count", type=int, help="default: by the number of readings")
    bucket.add_argument(
        "--summed", action="store_true", help="add up each sensor's time bins"
    )
    bucket.add_argument("--replace", action="store_true", help="store all runs anew")

    compact = add_command("compact", _compact)
    compact.add_argument("store", help="the folder of the archive, warehouse or store")
    compact.add_argument(
        "--everything", action="store_true", help="an archive's large loads too"
    )
    versions = add_command("versions", _versions)
    show = add_command("show", _show)
    retire = add_command("retire", _retire)
    for subparser in (versions, show, retire):
        subparser.add_argument("product", help="the product's folder")
    for option in ("--pin", "--unpin"):
        versions.add_argument(
            option, type=int, action="append", default=[], metavar="VERSION"
        )
    show.add_argument("--version", type=int, help="default: the current one")
    retire.add_argument(
        "--keep", type=int, required=True, help="how many of the newest stay"
    )

    follow = add_io_command("follow", _follow)
    follow.add_argument("stream", choices=list(STREAMS))
    follow.add_argument(
        "--inbox",
        required=True,
        help="where deliveries appear; for two tables, a subfolder each",
    )
    follow.add_argument(
        "--files-per-delivery", type=int, help="default: all that are waiting"
    )

    for subparser in (check, compare, show):
        subparser.add_argument("--member", default="table", help="table or error")
    for subparser in (build, run, follow, bucket):
        store_group = subparser.add_mutually_exclusive_group()
        for option, (_, producer) in RUN_STORE_TYPES.items():
            store_group.add_argument(
                f"--{option}", help=f"take the runs from this output of {producer}"
            )
        subparser.add_argument(
            "--runs", type=int, nargs="+", help="only these runs of the archive"
        )
    for subparser in (run, follow):
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a job's parameter",
        )

    add_io_command("convert", _convert)
    export = add_command("export", _export)
    export.add_argument("product", help="the product's folder")
    export.add_argument("file", help="the file to create")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("lumigrid")
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    try:
        return args.action(args) or 0
    except (AnalysisException, FileNotFoundError, ImportError, ValueError) as error:
        print(f"lumigrid: {error}", file=sys.stderr)
        return 2
    finally:
        logger.setLevel(previous_level)
