"""Command-line interface: ``python -m starloom COMMAND``. Directories can be on any storage accessible to Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from starloom.model.storage import load_model
from starloom.operators.evaluation import holdout_error
from starloom.operators.recommending import (
    LIST_LENGTH,
    recommend,
    recommend_approximately,
)
from starloom.operators.requests import answer_requests
from starloom.plans.end_to_end import recommend_from_files
from starloom.plans.ingest import explore, ingest, report_malformed_lines
from starloom.plans.inspection import inspect_customer
from starloom.plans.promotion import Trial, promote_if_better
from starloom.plans.train import prepare_folder, train_folder
from starloom.schemas import RATING_COLUMNS
from starloom.session import build_session, create_small_df
from starloom.sources.review_files import read_lines, read_reviews
from starloom.sources.versions import publish
from starloom.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    stream_table,
)
from starloom.streaming.serving import NewestModel, RequestScorer
from starloom.training.hyperparameters import Hyperparameters
from starloom.workspace import temporary_tables

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = build_session()
    with temporary_tables(spark):
        args.command(spark, args).show(args.show, truncate=40)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of raw review files into a typed table."""
    return ingest(spark, args.input_dir, args.output_dir)


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the raw lines that ingest would skip or repair, and quarantine the skipped ones."""
    malformed_lines = report_malformed_lines(
        read_lines(spark, args.input_dir), args.quarantine_dir
    )
    return malformed_lines.groupBy("fault", "skipped").count().orderBy("fault")


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the distribution of stars, the most reviewed products and the busiest customers of raw files."""
    return explore(spark, args.input_dir).orderBy(
        ["section", "rank"], ascending=[False, True]
    )


def _prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn raw files into train and test examples and id dictionaries."""
    return prepare_folder(spark, args.input_dir, args.output_dir)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train on raw files and publish the model."""
    _, result = train_folder(
        spark,
        args.input_dir,
        args.model_dir,
        _hyperparameters_from_args(args),
        args.run_dir,
    )
    return result.metrics()


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Measure a model's error on raw files of held-out reviews."""
    holdout = read_reviews(spark, args.input_dir, RATING_COLUMNS)
    return holdout_error(load_model(spark, args.model_dir).score(holdout))


def _inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one customer's reviews in raw files, and the catalog as a model ranks it for them."""
    customer_kwargs = {"customer_id": args.customer_id, "user_idx": args.user_idx}
    return inspect_customer(
        spark, args.input_dir, args.model_dir, **customer_kwargs
    ).orderBy("section", "rank")


def _promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Let a candidate model go live if it predicts raw files of held-out reviews better than the live one."""

    def load_trial() -> Trial:
        return Trial(
            load_model(spark, args.candidate_dir),
            read_reviews(spark, args.input_dir, RATING_COLUMNS),
        )

    decision = promote_if_better(spark, args.model_dir, args.name, load_trial)
    row = (
        decision.n_compared,
        decision.live_mse,
        decision.candidate_mse,
        decision.promoted,
    )
    return create_small_df(
        spark,
        [row],
        "n_compared bigint, live_mse double, candidate_mse double, promoted boolean",
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a Parquet table of JSON requests (request_id, body)."""
    requests = (
        spark.read.parquet(args.requests_dir).select("request_id", "body").distinct()
    )
    return publish(
        answer_requests(requests, load_model(spark, args.model_dir)), args.output_dir
    )


def _serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer the requests that have landed since the last run, with the newest published model."""
    scorer = RequestScorer(spark, args.output_dir, NewestModel(spark, args.model_dir))
    requests = stream_table(spark, args.requests_dir, "scoring_requests")
    scorer.start(
        requests,
        PROCESSING_TIME_TRIGGER if args.keep_running else AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return scorer.read()


def _recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the best products for every customer that a model knows."""
    recommend_fn = recommend_approximately if args.approximate else recommend
    return publish(
        recommend_fn(load_model(spark, args.model_dir), k=args.k), args.output_dir
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Go all the way from raw files to a model and titled recommendations."""
    return recommend_from_files(
        spark, args.input_dir, args.output_dir, _hyperparameters_from_args(args), args.k
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starloom", description="Review analytics and product recommendation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *positional_args: str, show: int = 20
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--show", type=int, default=show, help="rows of the result to print"
        )
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    add_command("ingest", _ingest, "input_dir", "output_dir", show=5)
    add_command("check", _check, "input_dir", "quarantine_dir")
    add_command("explore", _explore, "input_dir", show=120)
    add_command("prepare", _prepare, "input_dir", "output_dir")
    train_parser = add_command("train", _train, "input_dir", "model_dir", show=100)
    add_command("evaluate", _evaluate, "model_dir", "input_dir")
    inspect_parser = add_command(
        "inspect", _inspect, "model_dir", "input_dir", show=200
    )
    add_command("promote", _promote, "model_dir", "candidate_dir", "input_dir", "name")
    add_command("score", _score, "model_dir", "requests_dir", "output_dir")
    serve_parser = add_command(
        "serve", _serve, "model_dir", "requests_dir", "output_dir"
    )
    recommend_parser = add_command("recommend", _recommend, "model_dir", "output_dir")
    run_parser = add_command("run", _run, "input_dir", "output_dir")

    train_parser.add_argument(
        "--run-dir", help="store progress here, and resume from it"
    )
    customer_group = inspect_parser.add_mutually_exclusive_group(required=True)
    customer_group.add_argument("--customer-id", type=int, help="the customer's own id")
    customer_group.add_argument(
        "--user-idx", type=int, help="their place from 0 by number of reviews"
    )
    serve_parser.add_argument(
        "--keep-running",
        action="store_true",
        help="wait for more requests instead of stopping",
    )
    recommend_parser.add_argument(
        "--approximate",
        action="store_true",
        help="choose from a shortlist of the catalog",
    )
    for subparser in (recommend_parser, run_parser):
        subparser.add_argument(
            "-k", type=int, default=LIST_LENGTH, help="products per customer"
        )
    for subparser in (train_parser, run_parser):
        for field in fields(Hyperparameters):
            arg_type = int if field.default is None else type(field.default)
            flag = "--" + field.name.replace("_", "-")
            subparser.add_argument(
                flag, type=arg_type, default=field.default, help="default: %(default)s"
            )
    return parser


def _hyperparameters_from_args(args: argparse.Namespace) -> Hyperparameters:
    return Hyperparameters(
        **{field.name: getattr(args, field.name) for field in fields(Hyperparameters)}
    )
