"""CLI entry point for ``python -m flightmill.llm``, with one subcommand per operator."""

import sys

from flightmill import llm
from flightmill.cli import build_parser, run_command
from flightmill.llm.jobs import JOBS

sys.exit(run_command(build_parser(llm, JOBS)))
