"""Command-line interface. See `python -m crawlframe --help`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crawlframe.operators.backlog import DownloadStore
from crawlframe.operators.downloader import ClientConfig
from crawlframe.operators.robots import USER_AGENT
from crawlframe.plans.crawl import crawl_live
from crawlframe.plans.export import export_tables
from crawlframe.plans.web import LiveWeb
from crawlframe.queries import catalog
from crawlframe.session import build_session
from crawlframe.sources.bucket import FolderStore, open_bucket
from crawlframe.sources.files import FileSystem
from crawlframe.sources.store import Store
from crawlframe.streaming.crawl import StreamingCrawl

# Stores are nested: the crawl state contains the download store, which contains the robots.txt policy store.
_MAX_STORE_DEPTH = 2


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_arg_parser().parse_args(argv)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in catalog().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = catalog()[options.job]
    if options.state:
        if "folder" not in inspect.signature(job).parameters:
            raise SystemExit(f"{options.job} stores nothing, so it takes no --state")
        job = partial(job, folder=options.state)
    _write_or_show(job(build_session(options.job), options.data), options.output)


def _run_crawl(options: argparse.Namespace) -> None:
    spark = build_session("crawl")
    crawl = partial(
        crawl_live,
        max_waves=options.max_waves,
        object_store=_open_optional_bucket(spark, options),
    )
    _write_or_show(
        crawl(
            _build_seed_lists(spark, options),
            _client(options),
            options.state,
            options.cross_domain,
        ),
        options.output,
    )


def _list_superseded_paths(options: argparse.Namespace) -> None:
    spark = build_session("superseded")
    fs, folders, current_level = (
        FileSystem(spark, options.state),
        [options.state],
        [options.state],
    )
    for _ in range(_MAX_STORE_DEPTH):
        subfolders = (
            path for folder in current_level for path in fs.subfolders(folder, 1)
        )
        current_level = [
            path
            for path in subfolders
            if not path.rpartition("/")[2].startswith("commit-")
        ]
        folders += current_level
    for folder in folders:
        for path in Store(spark, folder, {}).superseded():
            print(path)


def _run_export(options: argparse.Namespace) -> None:
    print(
        "wrote",
        ", ".join(export_tables(build_session("export"), options.state, options.data)),
    )


def _run_fetcher(options: argparse.Namespace) -> None:
    spark = build_session("fetcher")
    seed_store = Store(spark, f"{options.state}/seeds", {"start_lists": "urls string"})
    seed_store.commit(append={"start_lists": _build_seed_lists(spark, options)})
    # New URLs wait for the current micro-batch to finish, so keep download passes and idle waits short.
    client_config = replace(_client(options), pass_s=60.0, max_idle_s=60.0)
    web = LiveWeb(client_config, DownloadStore(spark, f"{options.state}/downloads"))
    streaming_crawl = StreamingCrawl(spark, options.state)
    seed_lists = seed_store.read_stream("start_lists")
    streaming_crawl.start_fetcher(
        seed_lists, web, options.every, _open_optional_bucket(spark, options)
    ).awaitTermination()


def _run_parser(options: argparse.Namespace) -> None:
    streaming_crawl = StreamingCrawl(build_session("parser"), options.state)
    streaming_crawl.start_parser(options.cross_domain, options.every).awaitTermination()


def _build_seed_lists(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.range(1).select(lit(",".join(options.seed)).alias("urls"))


def _client(options: argparse.Namespace) -> ClientConfig:
    return ClientConfig(
        user_agent=options.user_agent, hosts_at_once=options.hosts_at_once
    )


def _open_optional_bucket(
    spark: SparkSession, options: argparse.Namespace
) -> FolderStore | None:
    return open_bucket(spark, options.bucket, escaped=False) if options.bucket else None


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _build_arg_parser() -> argparse.ArgumentParser:
    arg_parser = argparse.ArgumentParser(
        "crawlframe", description="Web crawling and crawl analytics on Spark."
    )
    subparsers = arg_parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs, "list the jobs")
    run = add_command("run", _run_job, "run a job over a folder of crawl tables")
    crawl = add_command(
        "crawl",
        _run_crawl,
        "crawl real hosts until nothing new appears, or carry on a stopped crawl",
    )
    export = add_command(
        "export",
        _run_export,
        "turn the state of `crawl`, or of the services, into tables for `run`",
    )
    fetcher = add_command(
        "fetcher", _run_fetcher, "the streaming service that fetches from real hosts"
    )
    parser = add_command(
        "parser", _run_parser, "the streaming service that parses what `fetcher` stores"
    )
    superseded = add_command(
        "superseded",
        _list_superseded_paths,
        "list the folders of a state that hold no current row and can go",
    )

    run.add_argument("job", choices=catalog(), metavar="job", help="a name from `list`")
    run.add_argument("--data", required=True, help="folder that holds the tables")
    run.add_argument("--state", help="folder in which the job keeps what it stores")
    export.add_argument("--data", required=True, help="new folder for the tables")
    crawl.add_argument(
        "--max-waves", type=int, help="pause after this many breadth-first waves"
    )
    for command in (crawl, export, fetcher, parser, superseded):
        command.add_argument(
            "--state",
            required=True,
            help="folder of the queues, the visited set and the pages",
        )
    for command in (crawl, fetcher):
        command.add_argument(
            "--seed", action="append", default=[], help="comma-separated start URLs"
        )
        command.add_argument(
            "--bucket",
            help="folder in which each page is also saved as a file under its key",
        )
        command.add_argument("--user-agent", default=USER_AGENT)
        command.add_argument(
            "--hosts-at-once",
            type=int,
            default=ClientConfig.hosts_at_once,
            help="hosts per task",
        )
    for command in (crawl, parser):
        command.add_argument(
            "--cross-domain", action="store_true", help="follow links to other hosts"
        )
    for command in (fetcher, parser):
        command.add_argument(
            "--every",
            help="poll endlessly, e.g. '1 minute'; else stop when the queue is empty",
        )
    for command in (run, crawl):
        command.add_argument(
            "--output",
            help="new folder for the result, as Parquet; else its first rows are shown",
        )
    return arg_parser


if __name__ == "__main__":
    main()
