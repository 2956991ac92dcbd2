"""Command-line interface for the scheduled jobs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from tallymart.functions.text import STANDARD_ALPHABET, UNICODE_ALPHABET
from tallymart.jobs.currency_mart import run_currency_mart
from tallymart.jobs.loyalty_mart import run_loyalty_mart
from tallymart.jobs.purchase_mart import run_purchase_mart
from tallymart.jobs.term_counts import run_term_count
from tallymart.session import build_session, configure_shuffle_partitions

_MONTH_HELP = "any day of the month to build, as yyyy-MM-dd"
_DATA_HELP = "the folder with the CSV inputs"


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Each subcommand sets a ``job`` function; other values are its arguments."""
    parser = argparse.ArgumentParser(
        prog="tallymart", description="Customer marts and word counts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    purchase = subparsers.add_parser(
        "purchase-mart", help="export one month's spend per customer"
    )
    purchase.set_defaults(job=run_purchase_mart)
    purchase.add_argument("part_date", type=date.fromisoformat, help=_MONTH_HELP)
    purchase.add_argument("--data-folder", required=True, help=_DATA_HELP)
    purchase.add_argument(
        "--output", required=True, help="a CSV folder that does not exist yet"
    )
    purchase.add_argument("--rejects", help="the folder for refused lines")

    currency = subparsers.add_parser(
        "currency-mart", help="store spend per customer in one currency"
    )
    currency.set_defaults(job=run_currency_mart)
    loyalty = subparsers.add_parser(
        "loyalty-mart", help="store spend, streaks and offers"
    )
    loyalty.set_defaults(job=run_loyalty_mart)
    for mart in (currency, loyalty):
        mart.add_argument("part_date", type=date.fromisoformat, help=_MONTH_HELP)
        mart.add_argument("currency", help="the currency to convert to, such as USD")
        mart.add_argument("--data-folder", required=True, help=_DATA_HELP)
        mart.add_argument(
            "--results-folder", required=True, help="where the mart is stored"
        )
        mart.add_argument(
            "--strict", action="store_true", help="fail on an unconvertible price"
        )
    for mart in (purchase, currency, loyalty):
        mart.add_argument(
            "--multiline",
            action="append",
            default=[],
            choices=["articles", "customers"]
            + ([] if mart is purchase else ["purchases"]),
            help="this input has line breaks inside quotes, so each of its files takes one task",
        )
    loyalty.add_argument(
        "level", type=int, help="the active months in a row that make a buyer loyal"
    )

    for name, term_label, length in (
        ("word-count", "words", 1),
        ("bigram-count", "word pairs", 2),
    ):
        count = subparsers.add_parser(
            name, help=f"count the {term_label} in a folder of text files"
        )
        count.set_defaults(
            job=run_term_count, length=length, alphabet=STANDARD_ALPHABET
        )
        count.add_argument("text_folder", help="only files directly inside it are read")
        count.add_argument(
            "--output", required=True, help="the CSV file to write or replace"
        )
        count.add_argument(
            "--unicode",
            dest="alphabet",
            action="store_const",
            const=UNICODE_ALPHABET,
            help="keep zeros, accents and other scripts",
        )
        count.add_argument(
            "--parts",
            dest="single_file",
            action="store_false",
            help="write a folder of ordered parts",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    job = arguments.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallymart").setLevel(logging.INFO)
    spark = build_session(f"tallymart {command}")
    configure_shuffle_partitions(
        spark, arguments.get("data_folder") or arguments["text_folder"]
    )
    job(spark, **arguments)
