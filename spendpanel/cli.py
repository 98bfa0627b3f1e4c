"""Command-line interface to list and run jobs, run the study, import CSVs and start streams."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spendpanel import plans
from spendpanel.operators.differences import diff_tables
from spendpanel.plans.deliveries.intake import create_folder_source, ingest_files
from spendpanel.plans.study.refresh import STATISTIC_KEY, refresh_costs, diff_results
from spendpanel.plans.study.run import describe_stages, run_study
from spendpanel.session import build_session
from spendpanel.sources import tables
from spendpanel.sources.encodings import WINDOWS_WESTERN
from spendpanel.sources.ingest import (
    EXPORT_SPECS,
    Tolerance,
    build_header_search,
    import_csv,
)
from spendpanel.sources.store import Store
from spendpanel.streaming import elections, ledger, loyalty

STREAMING_JOBS = {
    "market_share": (tables.INVOICE_LEDGER, ledger.maintain_market_shares),
    "ledger_arrivals": (tables.INVOICE_LEDGER, ledger.maintain_arrivals),
    "resent_lines": (tables.INVOICE_LEDGER, ledger.maintain_resent_lines),
    "loyalty_panel": (tables.REPORTED_SHARES, loyalty.maintain_loyalty_panel),
    "election_majority": (tables.ELECTION_FILES, elections.maintain_majorities),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public ``spendpanel.plans`` functions that map ``(spark, data_dir)`` to a DataFrame."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
            is_helper = name.startswith(("_", "read_"))
            if (
                has_job_params
                and signature.return_annotation is DataFrame
                and not is_helper
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0]
            for name, job in discover_jobs().items()
        }
        print(
            "".join(f"{name}: {summary}\n" for name, summary in summaries.items()),
            end="",
        )
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("spendpanel").setLevel(logging.INFO)
    options.action(build_session(), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    _output_result(
        job(spark, options.data_dir, *([options.out_dir] if accepts_out_dir else [])),
        options,
    )


def _diff(spark: SparkSession, options: argparse.Namespace) -> None:
    table = Store(spark, options.out_dir)[options.table]
    _output_result(diff_tables(table.previous(), table.read(), options.keys), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _study(spark: SparkSession, options: argparse.Namespace) -> None:
    describe_stages(run_study(spark, options.data_dir, options.out_dir)).show(
        truncate=False
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Store(spark, options.out_dir)
    inputs = (tables.HEALTH_COSTS, tables.COST_FILES)
    if not store["loyalty_study"].exists():
        raise SystemExit(f"there is no finished study in {options.out_dir}")
    refresh_costs(store, *tables.read_all(spark, options.data_dir, inputs))
    diff_results(store).orderBy(*STATISTIC_KEY).show(options.rows, truncate=False)


def _intake(spark: SparkSession, options: argparse.Namespace) -> None:
    source = create_folder_source(spark, options.inbox, options.source)
    audit_df = ingest_files(Store(spark, options.out_dir), source)
    sums = (
        F.sum(name).alias(name)
        for name in ("n_accepted", "n_rejected", "control_total")
    )
    audit_df.groupBy("kind").agg(count("*").alias("n_files"), *sums).orderBy(
        "kind"
    ).show()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    Store(spark, options.out_dir).maintained(options.table).compact()


def _recover(spark: SparkSession, options: argparse.Namespace) -> None:
    for name in Store(spark, options.out_dir).recover():
        print(name)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.max_rejected and not options.report_dir:
        raise SystemExit(
            "--max-rejected needs --report-dir, where the rejected lines are kept"
        )
    detect_header = options.find_header or options.alias
    import_csv(
        spark,
        options.table,
        options.csv_path,
        options.data_dir,
        options.multi_line,
        options.append,
        options.legacy_encoding,
        (
            Tolerance(options.report_dir, options.max_rejected)
            if options.report_dir
            else None
        ),
        (
            build_header_search(options.table, dict(options.alias))
            if detect_header
            else None
        ),
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    table, start_query = STREAMING_JOBS[options.name]
    inputs = [table.stream(spark, options.inbox, options.files_per_batch)]
    if start_query is loyalty.maintain_loyalty_panel:
        if not options.data_dir:
            raise SystemExit(
                "the loyalty panel needs --data-dir for the population table"
            )
        inputs.append(tables.POPULATION.read(spark, options.data_dir))
    store = Store(spark, options.out_dir, options.buckets)
    start_query(*inputs, store, options.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendpanel", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir", help="folder of input tables")
    run.add_argument(
        "--out-dir", help="folder for the tables that the job itself stores"
    )
    run.add_argument("--save", help="write the result to this new Parquet folder")
    run.add_argument(
        "--rows", type=int, default=100, help="rows to show when not saving"
    )
    run.set_defaults(action=_run)

    study = commands.add_parser(
        "study", help="run or resume all stages of the loyalty study"
    )
    study.add_argument("data_dir", help="folder of input tables")
    study.add_argument("out_dir", help="folder for the stages")
    study.set_defaults(action=_study)

    refresh = commands.add_parser(
        "refresh", help="apply revised costs to a stored study"
    )
    refresh.add_argument(
        "data_dir", help="folder of the published costs and the cost files"
    )
    refresh.add_argument("out_dir", help="folder of the stages")
    refresh.add_argument("--rows", type=int, default=200, help="figures to show")
    refresh.set_defaults(action=_refresh)

    intake = commands.add_parser(
        "intake", help="recognise and load a folder's new CSV deliveries"
    )
    intake.add_argument("inbox", help="folder of delivered files of any kind")
    intake.add_argument(
        "out_dir", help="folder for the loaded tables and their account"
    )
    intake.add_argument(
        "--source", default="inbox", help="the folder's name in the account"
    )
    intake.set_defaults(action=_intake)

    compact = commands.add_parser(
        "compact", help="write a maintained table's rows as one batch"
    )
    compact.add_argument("table")
    compact.add_argument("out_dir", help="folder of stored tables")
    compact.set_defaults(action=_compact)

    recover = commands.add_parser(
        "recover", help="finish the replacements that a stop left open"
    )
    recover.add_argument("out_dir", help="folder of stored tables")
    recover.set_defaults(action=_recover)

    diff = commands.add_parser(
        "diff", help="list what a stored table's last replacement changed"
    )
    diff.add_argument("table")
    diff.add_argument("out_dir", help="folder of stored tables")
    diff.add_argument(
        "--keys", nargs="+", required=True, help="columns that identify a row"
    )
    diff.add_argument("--save", help="write the changes to this new Parquet folder")
    diff.add_argument(
        "--rows", type=int, default=100, help="changes to show when not saving"
    )
    diff.set_defaults(action=_diff)

    load = commands.add_parser("import", help="store a CSV export as an input table")
    load.add_argument("table", choices=EXPORT_SPECS)
    load.add_argument("csv_path", help="a CSV file, or a folder of them")
    load.add_argument("data_dir", help="folder of input tables")
    load.add_argument(
        "--multi-line", action="store_true", help="allow line breaks inside quotes"
    )
    load.add_argument(
        "--append", action="store_true", help="add to the ledger or share table"
    )
    load.add_argument(
        "--legacy-encoding", default=WINDOWS_WESTERN, help="for files not in UTF-8"
    )
    load.add_argument(
        "--find-header", action="store_true", help="allow titles and any separator"
    )
    load.add_argument(
        "--alias",
        nargs=2,
        action="append",
        default=[],
        metavar=("SPELLING", "NAME"),
        help="another name for a column; implies --find-header",
    )
    load.add_argument(
        "--report-dir", help="list all bad lines and cells in this folder"
    )
    load.add_argument(
        "--max-rejected", type=float, default=0.0, help="share of bad lines allowed"
    )
    load.set_defaults(action=_import)

    stream = commands.add_parser("stream", help="keep a table current as files arrive")
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument("inbox", help="folder in which Parquet files arrive")
    stream.add_argument(
        "out_dir", help="folder for the tables and the stream's checkpoint"
    )
    stream.add_argument("--data-dir", help="folder of the population table")
    stream.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--buckets", type=int, help="partitions per year for new tables"
    )
    stream.set_defaults(action=_stream)
    return parser
