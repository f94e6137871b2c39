"""Command-line interface for the corpus operators. Each command reads one Parquet table and writes another."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from adtally.folders import cleanup_scratch
from adtally.llm.decontamination import find_contamination
from adtally.llm.html.extraction import extract_main_text
from adtally.llm.near_duplicates.classes import near_duplicate_classes
from adtally.llm.packing.pieces import tokenize_into_pieces
from adtally.llm.packing.sequences import assemble_sequences, assign_pieces_to_sequences
from adtally.llm.pii.pseudonyms import get_pseudonym_key, pseudonymise
from adtally.llm.quality.rules import judge_quality
from adtally.llm.secrets.scan import find_secrets, mask_secrets
from adtally.llm.substrings.removal import without_repeated_substrings
from adtally.llm.urls.model import train_url_model
from adtally.llm.urls.rules import UrlRule
from adtally.llm.urls.verdicts import classify_urls
from adtally.llm.warc.normaliser import normalise_archives
from adtally.llm.warc.reader import read_archives
from adtally.llm.warc.writer import write_archives
from adtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    operator, input_path, output_path = (
        options.pop(name) for name in ("operator", "input", "output")
    )
    spark = build_session(f"adtally corpus {options.pop('name')}")
    try:
        operator(spark.read.parquet(input_path), **options).write.parquet(output_path)
    finally:
        cleanup_scratch(spark)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Omitted options fall back to the operator's own defaults."""
    parser = argparse.ArgumentParser(
        prog="python -m adtally.llm", description="Prepare a text corpus for training."
    )
    commands = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        operator: Callable[..., DataFrame],
        summary: str,
        **option_types: type,
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        command.set_defaults(operator=operator)
        command.add_argument("input", help="the Parquet table to read")
        command.add_argument("output", help="a new folder for the result as Parquet")
        for option, option_type in option_types.items():
            command.add_argument(f"--{option.replace('_', '-')}", type=option_type)
        return command

    add_command("extract", extract_main_text, "Extract the main text of pages.")
    add_command(
        "quality",
        judge_quality,
        "Judge documents against their language and source.",
        reach=float,
        min_peers=int,
    )
    add_command(
        "near-duplicates",
        near_duplicate_classes,
        "Group near-duplicates.",
        shingle_words=int,
        min_percent=int,
    )
    add_command(
        "substrings",
        without_repeated_substrings,
        "Remove strings that have occurred before.",
        window_bytes=int,
    )

    command = add_command(
        "contamination",
        _run_contamination,
        "Find benchmark passages.",
        passage_words=int,
        min_percent=int,
    )
    command.add_argument(
        "--benchmark", required=True, help="a Parquet table of item_id and text"
    )
    command = add_command(
        "pii", _run_pii, "Replace personal data by pseudonyms under the configured key."
    )
    command.add_argument(
        "--reverse", action="store_true", help="restore the original values instead"
    )
    command = add_command(
        "secrets", _run_secrets, "Find credentials, private keys and signed tokens."
    )
    command.add_argument(
        "--mask",
        action="store_true",
        help="write the documents with their secrets masked",
    )
    command = add_command(
        "pack",
        _run_packing,
        "Pack tokenized documents into sequences.",
        capacity=int,
        end_id=int,
    )
    command.add_argument(
        "--tokenizer-file",
        required=True,
        help="a tokenizer's JSON file that all executors can read",
    )
    command.add_argument(
        "--by-word",
        action="store_true",
        help="the tokenizer drops white space, so remember words",
    )
    command = add_command(
        "urls", _run_url_filter, "Allow or block pages by their address."
    )
    command.add_argument(
        "--labels",
        required=True,
        help="a Parquet table of url and blocked to learn from",
    )
    for verdict in ("allow", "block"):
        command.add_argument(
            f"--{verdict}",
            action="append",
            metavar="HOST/PATH",
            help="a rule; repeatable",
        )

    write_command = add_command(
        "warc-write",
        write_archives,
        "Write pages as web archives, and their manifest.",
        file_bytes=int,
    )
    normalise_command = add_command(
        "warc-normalise",
        normalise_archives,
        "Make the archives of a manifest seekable.",
    )
    for command in (write_command, normalise_command):
        command.add_argument(
            "--folder", required=True, help="where the new archives go"
        )
    add_command(
        "warc-read",
        read_archives,
        "Read the records of a manifest of seekable archives.",
    )
    return parser


def _run_contamination(docs: DataFrame, benchmark: str, **options: int) -> DataFrame:
    return find_contamination(
        docs, docs.sparkSession.read.parquet(benchmark), **options
    )


def _run_pii(docs: DataFrame, reverse: bool = False) -> DataFrame:
    return pseudonymise(docs, get_pseudonym_key(), reverse=reverse)


def _run_secrets(docs: DataFrame, mask: bool = False) -> DataFrame:
    return mask_secrets(docs) if mask else find_secrets(docs)


def _run_packing(docs: DataFrame, capacity: int = 2048, **options: object) -> DataFrame:
    return assemble_sequences(
        assign_pieces_to_sequences(
            tokenize_into_pieces(docs, capacity=capacity, **options), capacity
        )
    )


def _run_url_filter(pages: DataFrame, labels: str, **names: list[str]) -> DataFrame:
    rules = [
        UrlRule.named(verdict, name)
        for verdict, rule_names in names.items()
        for name in rule_names
    ]
    return classify_urls(
        pages, rules, train_url_model(pages.sparkSession.read.parquet(labels))
    )
