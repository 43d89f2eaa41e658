"""Command-line interface: ``python -m tallyworks <command> ...``. Arguments are derived from each job's signature."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType
from typing import get_args, get_origin

from tallyworks import plans
from tallyworks.plans.attendance import jobs as attendance
from tallyworks.plans.chat import jobs as chat
from tallyworks.plans.delivery import jobs as delivery
from tallyworks.plans.gestures import jobs as gestures
from tallyworks.plans.retail import jobs as retail
from tallyworks.plans.risk import jobs as risk
from tallyworks.plans.sentences import jobs as sentences
from tallyworks.session import build_session
from tallyworks.streaming import attendance as attendance_streams
from tallyworks.streaming import chat as chat_streams
from tallyworks.streaming import game as game_streams
from tallyworks.streaming import gestures as gesture_streams
from tallyworks.streaming import retail as retail_streams
from tallyworks.streaming import risk as risk_streams

COMMANDS: dict[str, Callable] = {
    "sales-ingest": retail.ingest_dumps,
    "sales-merge": retail.merge,
    "sales-finalize": retail.finalize,
    "sales-reports": retail.write_reports,
    "sales-publish": retail.publish,
    "sales-forecast": retail.forecast,
    "delivery-features": delivery.build_features,
    "risk-train": risk.train,
    "risk-score": risk.score,
    "risk-triage": risk.triage,
    "risk-explain": risk.explain,
    "risk-review": risk.review,
    "risk-warn": risk.warn,
    "risk-factors": risk.rank_factors,
    "clips-record": gestures.record_clips,
    "clips-export": gestures.export_clips,
    "clips-load": gestures.load_clips,
    "gestures-train": gestures.train,
    "gestures-train-epochs": gestures.train_by_epochs,
    "gestures-evaluate": gestures.evaluate,
    "gestures-transcribe": gestures.transcribe,
    "sentences-prepare": sentences.prepare_pairs,
    "sentences-train": sentences.train,
    "sentences-generate": sentences.generate,
    "sentences-evaluate": sentences.evaluate,
    "users-register": attendance.register_users,
    "users-delete": attendance.delete_users,
    "faces-enrol": attendance.enrol_faces,
    "faces-train": attendance.train_recogniser,
    "faces-recognise": attendance.recognise_faces,
    "faces-identify": attendance.identify_faces,
    "attendance-history": attendance.list_history,
    "game-rounds": game_streams.stored_rounds,
    "chat-ask": chat.ask,
    "stream-weekly-series": retail_streams.maintain_weekly_series,
    "stream-inventory-policy": retail_streams.maintain_inventory_policy,
    "stream-risk-scores": risk_streams.score_arrivals,
    "stream-windows": gesture_streams.maintain_windows,
    "stream-clips": gesture_streams.maintain_clips,
    "stream-phrases": gesture_streams.maintain_phrases,
    "stream-translation": gesture_streams.translate,
    "stream-attendance-log": attendance_streams.append_logs,
    "stream-users": attendance_streams.maintain_users,
    "stream-logins": game_streams.maintain_logins,
    "stream-game-rounds": game_streams.maintain_rounds,
    "stream-leaderboards": game_streams.maintain_leaderboards,
    "stream-room-status": game_streams.maintain_room_status,
    "stream-moderation": chat_streams.moderate_arrivals,
}


def discover_queries() -> dict[str, Callable]:
    """Return the public functions of each domain's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{domain.name}.queries")
        for domain in iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in get_public_functions(module).items()
    }


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    members = inspect.getmembers(module, inspect.isfunction)
    return {
        name: function
        for name, function in members
        if function.__module__ == module.__name__ and name[0] != "_"
    }


def build_job_parser(
    program: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Jobs take a SparkSession first and may return a DataFrame."""
    parser = argparse.ArgumentParser(prog=program)
    _add_commands(parser, jobs, "command")
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Run one Spark job or query."
    )
    subparsers = _add_commands(parser, COMMANDS, "command")
    query_parser = subparsers.add_parser(
        "query", help="Answer one named question about a folder of input tables."
    )
    _add_commands(query_parser, discover_queries(), "name")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    run(build_parser(), argv)


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> None:
    """Run the selected job and either show its result or write it to Parquet."""
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    result_path = arguments.pop("save_result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if result is None:
        return
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()


def _add_commands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable], metavar: str
):
    subparsers = parser.add_subparsers(required=True, metavar=metavar)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="store the result as Parquet instead of showing it",
        )
    return subparsers


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add the parameter as an option if it has a default, or as a positional argument otherwise."""
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": (
                datetime.date.fromisoformat if arg_type is datetime.date else arg_type
            )
        }
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        option = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )
