"""Command-line interface for the four pipeline stages, end-to-end runs, and built-in queries."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from phrasemill.operators.scoring import REPORT_SIZE
from phrasemill.plans import staged
from phrasemill.plans.collocations import collocations_in_documents
from phrasemill.plans.launch import LaunchFailedError, launch_runs
from phrasemill.plans.staged import (
    InputMismatchError,
    RawCorpus,
    StagedRun,
    StageFailedError,
)
from phrasemill.queries import get_query_catalog
from phrasemill.runtime import filesystem
from phrasemill.runtime.session import create_session
from phrasemill.sources.stage_files import write_report
from phrasemill.sources.stop_lists import default_stopwords, load_stopwords

_ARGUMENTS = {
    "unigrams": {"help": "SequenceFiles of unigram records"},
    "bigrams": {"help": "SequenceFiles of bigram records"},
    "totals": {"help": "the folder written by stage 1"},
    "pairs": {"help": "the folder written by stage 2"},
    "scores": {"help": "the folder written by stage 3"},
    "documents": {"help": "a Parquet table with the columns year and text"},
    "name": {
        "choices": sorted(get_query_catalog()),
        "metavar": "name",
        "help": "one that 'list' shows",
    },
    "folder": {"help": "a folder of corpus tables"},
    "out": {"help": "the output folder"},
    "base": {"help": "the folder in which each run gets a new one"},
    "--corpus": {
        "nargs": 3,
        "action": "append",
        "required": True,
        "metavar": ("NAME", "UNIGRAMS", "BIGRAMS"),
        "help": "a corpus to run; may be repeated",
    },
    "--stop-list": {
        "action": "append",
        "metavar": "PATH",
        "help": "a UTF-8 file of stop words, in place of the built-in list; may be repeated",
    },
    "--top": {
        "type": int,
        "default": REPORT_SIZE,
        "help": "collocations to keep per decade",
    },
    "--state": {
        "metavar": "FOLDER",
        "help": "where the query keeps its tables; give the same folder again to continue them",
    },
    "--strict": {"action": "store_true", "help": "fail on a record with a bad number"},
    "--on-malformed": {
        "choices": ("drop", "fail"),
        "default": "drop",
        "help": "what to do about a record with a bad number",
    },
}


class UnsupportedOption(ValueError):
    """Raised when an option is passed to a query that does not support it."""


_REPORTED_ERRORS = (
    *(OSError, AnalysisException, SparkRuntimeException),
    *(InputMismatchError, StageFailedError, LaunchFailedError, UnsupportedOption),
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Print usage if an argument is missing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("phrasemill").setLevel(logging.INFO)
    try:
        args.command(args)
    except _REPORTED_ERRORS as error:
        print(f"phrasemill: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="phrasemill", description="Find each decade's collocations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    filter_options = ("--stop-list", "--on-malformed")
    add_command("run", _run, "unigrams", "bigrams", "out", "--top", *filter_options)
    add_command(
        "resume", _cmd_resume, "unigrams", "bigrams", "out", "--top", *filter_options
    )
    add_command("launch", _cmd_launch, "base", "--corpus", "--top", *filter_options)
    add_command("totals", _cmd_totals, "unigrams", "out", "--on-malformed")
    add_command("pairs", _pairs, "unigrams", "bigrams", "out", *filter_options)
    add_command(
        "scores", _cmd_scores, "pairs", "unigrams", "totals", "out", *filter_options
    )
    add_command("report", _cmd_report, "scores", "out", "--top")
    add_command("documents", _cmd_documents, "documents", "out", "--top", "--stop-list")
    add_command("query", _cmd_query, "name", "folder", "out", "--state", "--strict")
    add_command("list", _cmd_list)
    return parser


def _run(args: Namespace) -> None:
    """Run all four stages into a new folder."""
    _create_staged_run(args).start()


def _cmd_resume(args: Namespace) -> None:
    """Finish a run that stopped halfway."""
    _create_staged_run(args).resume()


def _cmd_launch(args: Namespace) -> None:
    """Run several corpora at once, and print the new folder of each."""
    spark = create_session()
    corpora = {
        name: RawCorpus(spark, *paths, args.on_malformed)
        for name, *paths in args.corpus
    }
    for name, run in launch_runs(
        corpora, args.base, _resolve_stop_words(spark, args), args.top
    ).items():
        print(f"{name}\t{run.out}")


def _cmd_totals(args: Namespace) -> None:
    """Stage 1: the size of each decade."""
    staged.totals_job(_load_corpus(args), args.out)


def _pairs(args: Namespace) -> None:
    """Stage 2: stop-free pairs with their first word's count."""
    corpus = _load_corpus(args)
    staged.pairs_job(corpus, args.out, _resolve_stop_words(corpus.spark, args))


def _cmd_scores(args: Namespace) -> None:
    """Stage 3: the score of every pair."""
    corpus = _load_corpus(args)
    staged.scores_job(
        args.pairs,
        corpus,
        args.totals,
        args.out,
        _resolve_stop_words(corpus.spark, args),
    )


def _cmd_report(args: Namespace) -> None:
    """Stage 4: each decade's strongest pairs, in order."""
    staged.report_job(create_session(), args.scores, args.out, args.top)


def _cmd_documents(args: Namespace) -> None:
    """Write the report for running text."""
    spark = create_session()
    filesystem.require_absent(spark, args.out)
    documents = spark.read.parquet(args.documents).select("year", "text")
    write_report(
        collocations_in_documents(
            documents, _resolve_stop_words(spark, args), args.top
        ),
        args.out,
    )


def _cmd_query(args: Namespace) -> None:
    """Run a ready-made query and write its result as Parquet."""
    query = get_query_catalog()[args.name]
    options = {}
    for option, parameter in (("state", "out"), ("strict", "strict")):
        if value := getattr(args, option):
            if parameter not in inspect.signature(query).parameters:
                raise UnsupportedOption(f"{args.name} does not take --{option}")
            options[parameter] = value
    spark = create_session()
    filesystem.require_absent(spark, args.out)
    query(spark, args.folder, **options).write.parquet(args.out)


def _cmd_list(_: Namespace) -> None:
    """Show the ready-made queries."""
    for name, query in get_query_catalog().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _create_staged_run(args: Namespace) -> StagedRun:
    corpus = _load_corpus(args)
    return StagedRun(
        corpus, args.out, _resolve_stop_words(corpus.spark, args), args.top
    )


def _load_corpus(args: Namespace) -> RawCorpus:
    return RawCorpus(
        create_session(), args.unigrams, vars(args).get("bigrams"), args.on_malformed
    )


def _resolve_stop_words(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        load_stopwords(spark, *args.stop_list)
        if args.stop_list
        else default_stopwords(spark)
    )
