"""Command-line interface: `python -m holdfast <command> ...`. Folder arguments accept any URI Spark can access."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from holdfast.errors import HoldfastError
from holdfast.plans.briefings.prompts import write_priority_prompts
from holdfast.plans.briefings.publishing import publish_executive_briefings
from holdfast.plans.exploration.figures import write_figure_data
from holdfast.plans.exploration.report import write_exploration
from holdfast.plans.exports import export_csv
from holdfast.plans.fusion.profiles import fuse
from holdfast.plans.fusion.report import report
from holdfast.plans.fusion.scoring import write_answers, write_scores
from holdfast.plans.modelling.balancing import write_training_sets
from holdfast.plans.modelling.churn import CHURN_MODEL, CHURN_SETTINGS
from holdfast.plans.modelling.training import TRAINED, TrainingOptions, train
from holdfast.plans.preparation.modelling_table import Recipe, prepare
from holdfast.plans.stages import STAGE_OUTPUTS, run_stages
from holdfast.plans.upkeep.backtest import backtest_churn_model
from holdfast.plans.upkeep.corrections import merge_transaction_corrections
from holdfast.plans.upkeep.new_extract import rescore
from holdfast.plans.upkeep.promotion import challenge, appoint_first_champion
from holdfast.plans.upkeep.refresh import CustomerSummary
from holdfast.session import build_session
from holdfast.sources import schemas
from holdfast.sources.csv_extract import ingest_extract
from holdfast.sources.folders import Folder
from holdfast.sources.tables import Source
from holdfast.sources.workspace import Workspace
from holdfast.streaming.activity import (
    follow_monthly_engagement,
    follow_quarterly_revenue,
    follow_usage_trend,
)
from holdfast.streaming.feeds import Feed
from holdfast.streaming.requests import follow_score_requests

# Maps each source table to the streaming job that consumes it.
STREAMS: dict[str, Callable[[Feed, Workspace], object]] = {
    schemas.TRANSACTIONS: follow_quarterly_revenue,
    schemas.USAGE: follow_usage_trend,
    schemas.EVENTS: follow_monthly_engagement,
    schemas.SCORE_REQUESTS: lambda feed, workspace: follow_score_requests(
        feed, workspace, workspace
    ),
}

OPTIONS = {
    "--source": {"required": True, "help": "folder of the source tables"},
    "--stop-after": {"choices": list(STAGE_OUTPUTS), "default": "report"},
    "--search": {
        "action": "store_true",
        "help": "search the settings of both models first",
    },
    "--skip-checks": {
        "action": "store_true",
        "help": "leave out cross-validation, ablation and other clusterings",
    },
    "--trial-trees": {
        "type": int,
        "help": "for a quick trial run, grow no more trees than this in any model",
    },
    "--adopt-columns": {
        "action": "store_true",
        "help": "use undeclared customer and dimension columns as features",
    },
    "--keep-recipe": {
        "action": "store_true",
        "help": "fill and encode as the trained models expect",
    },
    "--first-month": {
        "type": date.fromisoformat,
        "required": True,
        "help": "loads from this day on go month by month",
    },
    "--table": {
        "choices": list(STREAMS),
        "required": True,
        "help": "the table whose files arrive",
    },
    "--landing": {"required": True, "help": "folder in which the Parquet files arrive"},
}


class Commands:
    """CLI handlers, one public method per command. Each method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, arguments: argparse.Namespace):
        self.spark = spark
        self.arguments = arguments
        self.workspace = Workspace(spark, arguments.output)

    def ingest(self) -> None:
        """Load a CSV extract into typed tables; the output then serves as the source of other commands."""
        ingest_extract(self.spark, self.arguments.source, self.arguments.output)

    def run(self) -> None:
        """Prepare, train, fuse and report, resuming at the first unfinished stage."""
        run_stages(
            self.spark,
            self.arguments.source,
            self.arguments.output,
            self.arguments.stop_after,
            self._options(),
        )

    def prepare(self) -> None:
        """Build the modelling table."""
        recipe = (
            Recipe.load(self.workspace.latest(TRAINED))
            if self.arguments.keep_recipe
            else None
        )
        prepare(self._source(), self.workspace, recipe, self.arguments.adopt_columns)

    def train(self) -> None:
        """Train the churn, revenue and segmentation models."""
        train(self.workspace, self._options())

    def fuse(self) -> None:
        """Write one profile per account."""
        fuse(self.workspace)

    def report(self) -> None:
        """Write the segment and portfolio tables."""
        report(self.workspace)

    def split(self) -> None:
        """Write the balanced training set and the hold-out, for use in other tools."""
        write_training_sets(self.workspace)

    def score(self) -> None:
        """Score every account with the saved models."""
        write_scores(self.workspace)

    def rescore(self) -> None:
        """Score a newer extract with the saved models, leaving every earlier output as it is."""
        rescore(self._source(), self.workspace)

    def challenge(self) -> None:
        """Retrain the churn model on a newer extract, and make it the champion if it is better."""
        trained = self.workspace.latest(TRAINED)
        appoint_first_champion(
            self.workspace, trained / CHURN_MODEL, Recipe.load(trained)
        )
        challenge(
            self._source(),
            self.workspace,
            CHURN_SETTINGS.limited(self.arguments.trial_trees),
        )

    def backtest(self) -> None:
        """Train a churn model on past quarters and test it on who left in the next."""
        settings = CHURN_SETTINGS.limited(self.arguments.trial_trees)
        backtest_churn_model(
            self.spark, self.arguments.source, self.arguments.output, settings
        )

    def answer(self) -> None:
        """Answer the scoring requests in the source folder."""
        write_answers(self.workspace, self._source().table(schemas.SCORE_REQUESTS))

    def figures(self) -> None:
        """Write the data of the diagnostic charts."""
        write_figure_data(self.workspace)

    def explore(self) -> None:
        """Write all tables of the exploratory analysis."""
        write_exploration(self.arguments.source, self.workspace)

    def export(self) -> None:
        """Copy the main tables that have been written so far to CSV."""
        export_csv(self.workspace)

    def prompt(self) -> None:
        """Write the language-model prompts for the most exposed accounts."""
        write_priority_prompts(self.workspace)

    def brief(self) -> None:
        """Publish and audit the recorded briefings on the most exposed accounts."""
        publish_executive_briefings(
            self.spark, self.arguments.source, self.arguments.output
        )

    def refresh(self) -> None:
        """Apply new loads to the stored per-customer summary."""
        CustomerSummary(self.workspace).refresh(
            self._source(), self.arguments.first_month
        )

    def correct(self) -> None:
        """Merge files of corrected postings into the stored transaction table."""
        merge_transaction_corrections(
            self.spark, self.arguments.source, self.arguments.output
        )

    def follow(self) -> None:
        """Stream the files that have arrived since the last run into their output table."""
        feed = Feed(Folder(self.spark, self.arguments.landing), self.arguments.table)
        STREAMS[feed.table](feed, self.workspace)

    def _source(self) -> Source:
        return Source(self.spark, self.arguments.source)

    def _options(self) -> TrainingOptions:
        checks = dict.fromkeys(
            ["validate", "cross_check"], not self.arguments.skip_checks
        )
        return TrainingOptions(
            search=self.arguments.search,
            trial_trees=self.arguments.trial_trees,
            **checks,
        )


# Maps each command to the options it accepts in addition to --output.
COMMANDS = {
    Commands.ingest: ["--source"],
    Commands.run: [
        "--source",
        "--stop-after",
        "--search",
        "--skip-checks",
        "--trial-trees",
    ],
    Commands.prepare: ["--source", "--keep-recipe", "--adopt-columns"],
    Commands.train: ["--search", "--skip-checks", "--trial-trees"],
    Commands.fuse: [],
    Commands.report: [],
    Commands.split: [],
    Commands.score: [],
    Commands.rescore: ["--source"],
    Commands.challenge: ["--source", "--trial-trees"],
    Commands.backtest: ["--source", "--trial-trees"],
    Commands.answer: ["--source"],
    Commands.figures: [],
    Commands.explore: ["--source"],
    Commands.export: [],
    Commands.prompt: [],
    Commands.brief: ["--source"],
    Commands.refresh: ["--source", "--first-month"],
    Commands.correct: ["--source"],
    Commands.follow: ["--table", "--landing"],
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("--output", required=True, help="the workspace folder")
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. On invalid input, exit with an error message instead of a stack trace."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        arguments.command(Commands(spark or build_session(), arguments))
    except HoldfastError as error:
        raise SystemExit(f"holdfast: {error}") from error
