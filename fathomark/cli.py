"""Run a job, a stream or a ready-made query from the command line."""

from __future__ import annotations

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fathomark.jobs import clusters, delivery, grids, ingest, regression, signals
from fathomark.operators.delivery import DEPOT, RADIUS_M
from fathomark.operators.grids import TOLERANCE
from fathomark.operators.kmeans import DEFAULT_K_VALUES
from fathomark.operators.scoring import collect_layouts
from fathomark.operators.training import Recipe
from fathomark.plans import clusters as cluster_queries
from fathomark.plans import delivery as delivery_queries
from fathomark.plans import grids as grid_queries
from fathomark.plans import ingest as ingest_queries
from fathomark.plans import regression as regression_queries
from fathomark.plans import signals as signal_queries
from fathomark.plans import streams
from fathomark.session import build_session
from fathomark.sources.tables import read_table
from fathomark.sources.text import read_lines

_MAX_DISPLAY_ROWS = 100
_PATH_OPTIONS = {
    "data": "folder of Parquet tables",
    "input": "text file, or folder of text files",
    "features": "CSV file of features, or folder of them",
    "targets": "CSV file of targets, or folder with the same file names",
    "output": "folder for the job's tables and reports",
}


def get_public_functions(*modules) -> dict[str, Callable]:
    """The functions that these modules define and export, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = get_public_functions(
    delivery_queries,
    ingest_queries,
    signal_queries,
    cluster_queries,
    regression_queries,
    grid_queries,
)
STREAMS = get_public_functions(streams)


def rank_sites(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the customers near a depot as a table, and rank their postal codes by demand."""
    return delivery.rank_sites(
        spark,
        args.data,
        args.table,
        args.table_path,
        tuple(args.depot),
        args.radius,
        args.sites,
    )


def mine_signals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the repeating source in detection files, and write the text reports."""
    candidates = None if args.discover else args.candidate or signals.CANDIDATES
    return signals.mine_signals(spark, args.input, args.output, candidates)


def discover_sources(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find two candidates in detection files, report their boxes, and name the stronger one."""
    return signals.discover_sources(
        spark, args.input, args.output, args.candidate or ()
    )


def load_detections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load detection files into a typed table and a quarantine."""
    return ingest.load_detections(spark, args.input, args.output)


def merge_detections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the detection files that are not merged yet to the stored cell statistics."""
    table = ingest.open_cell_statistics(
        read_table(spark, args.data, "detections"), args.output
    )
    ingest.merge_detection_files(table, read_lines(spark, args.input))
    return table.read()


def load_points(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the flawless point files into a table, and report the others."""
    return ingest.load_points(spark, args.input, args.output)


def load_samples(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pair feature and target files into a table of samples."""
    return ingest.load_training_samples(spark, args.features, args.targets, args.output)


def profile_clusters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the clusters in point files, and give their size, place and explained variance."""
    ks = range(args.min_k, args.max_k + 1)
    return clusters.profile_clusters(spark, args.input, args.output, ks, args.seed)


def export_projections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the clusters in point files, and write each in its own principal coordinates."""
    ks = range(args.min_k, args.max_k + 1)
    return clusters.export_projections(spark, args.input, args.output, ks, args.seed)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a network on feature and target files, and give its learning curves."""
    recipe = (
        _build_training_config(args).for_layout(*args.widths)
        if args.widths
        else _build_training_config(args)
    )
    paths = args.features, args.targets, args.output
    return regression.train_and_evaluate(
        spark, *paths, recipe, widths_from_files=not args.widths
    )


def train_layouts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train one network for every pair of widths in the files, and give the predictions."""
    paths = args.features, args.targets, args.output
    return regression.train_per_shape(spark, *paths, _build_training_config(args))


def fit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a network on the table of samples, and give its predictions."""
    samples = read_table(spark, args.data, "training_samples")
    if not (widths := args.widths or next(iter(collect_layouts(samples)), None)):
        raise ValueError("there are no training samples")
    return regression.fit_and_score(
        samples, args.output, _build_training_config(args).for_layout(*widths)
    )


def fill_gaps(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fill the missing readings of plate scans, and report the change of every pass."""
    readings = read_table(spark, args.data, "plate_readings")
    return grids.impute_missing_cells(
        readings, args.output, args.tolerance, args.max_passes
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    return QUERIES[args.name](spark, args.data)


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Follow a folder of tables as files land in it, going on from the last run."""
    return STREAMS[args.name](spark, args.data, args.output, args.interval)


def _build_training_config(args: Namespace) -> Recipe:
    settings = ("epochs", "batch_size", "seed", "shard_batches")
    return Recipe(
        hidden=tuple(args.hidden), **{name: getattr(args, name) for name in settings}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fathomark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *places: str, names: dict | None = None
    ) -> argparse.ArgumentParser:
        listing = [
            f"  {name}\n      {f.__doc__}" for name, f in sorted((names or {}).items())
        ]
        sub = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            epilog="\n".join(["names:", *listing]) if names else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        if names:
            sub.add_argument(
                "name", choices=names, metavar="name", help="one of the names below"
            )
        for place in places:
            sub.add_argument(place, help=_PATH_OPTIONS[place])
        sub.add_argument("--save", help="write the result to this new Parquet folder")
        sub.set_defaults(run=run)
        return sub

    sites = command(rank_sites, "data")
    sites.add_argument(
        "--table", default="distance", help="name of the new distance table"
    )
    sites.add_argument(
        "--table-path", help="folder for its files, instead of the warehouse"
    )
    sites.add_argument(
        "--depot", type=float, nargs=2, default=DEPOT, metavar=("LNG", "LAT")
    )
    sites.add_argument("--radius", type=float, default=RADIUS_M, help="in metres")
    sites.add_argument("--sites", type=int, default=3)

    cell = {
        "type": float,
        "nargs": 3,
        "action": "append",
        "metavar": ("FREQ", "ASC", "DEC"),
    }
    mining = command(mine_signals, "input", "output").add_mutually_exclusive_group()
    mining.add_argument(
        "--discover", action="store_true", help="find candidates in the files"
    )
    for search in (mining, command(discover_sources, "input", "output")):
        search.add_argument(
            "--candidate", **cell, help="a cell to examine; may be repeated"
        )
    for run in (load_detections, load_points):
        command(run, "input", "output")
    command(merge_detections, "data", "input", "output")
    command(load_samples, "features", "targets", "output")

    for run in (profile_clusters, export_projections):
        discovery = command(run, "input", "output")
        discovery.add_argument("--min-k", type=int, default=min(DEFAULT_K_VALUES))
        discovery.add_argument("--max-k", type=int, default=max(DEFAULT_K_VALUES))
        discovery.add_argument("--seed", type=int, default=1)

    usual = Recipe()
    trainers = [
        command(train, "features", "targets", "output"),
        command(fit, "data", "output"),
    ]
    for trainer in trainers:
        usage = (
            "use only samples of these widths; by default they are taken from the data"
        )
        trainer.add_argument(
            "--widths", type=int, nargs=2, metavar=("IN", "OUT"), help=usage
        )
    for trainer in (*trainers, command(train_layouts, "features", "targets", "output")):
        trainer.add_argument("--hidden", type=int, nargs="+", default=usual.hidden)
        trainer.add_argument("--epochs", type=int, default=usual.epochs)
        trainer.add_argument("--batch-size", type=int, default=usual.batch_size)
        trainer.add_argument("--shard-batches", type=int, default=usual.shard_batches)
        trainer.add_argument("--seed", type=int, default=usual.seed)

    filling = command(fill_gaps, "data", "output")
    filling.add_argument("--tolerance", type=float, default=TOLERANCE)
    filling.add_argument("--max-passes", type=int, default=20)

    command(query, "data", names=QUERIES)
    following = command(stream, "data", "output", names=STREAMS)
    following.add_argument(
        "--interval", help='keep running, with a batch every, say, "1 minute"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and save or show its result."""
    args = _build_parser().parse_args(argv)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
