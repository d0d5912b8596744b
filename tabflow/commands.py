"""Command lines whose subcommands are functions of a session and of named options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from tabflow.errors import TabflowError
from tabflow.session import build_session

Command = Callable[..., None]


@dataclass(frozen=True)
class CommandLine:
    """``options`` says how each parameter is asked for. One without a default is required."""

    program: str
    description: str
    options: Mapping[str, Mapping[str, Any]]
    commands: dict[str, Command] = field(default_factory=dict)

    def command(self, function: Command) -> Command:
        """Make a function a subcommand of its own name."""
        self.commands[_to_kebab_case(function.__name__)] = function
        return function

    def main(self, argv: Sequence[str] | None = None) -> int:
        """Run one command. A refused input, model or fit gives a one-line message and status 1."""
        options = vars(self._parser().parse_args(argv))
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("tabflow").setLevel(logging.INFO)
        name = options.pop("command")
        try:
            self.commands[name](build_session(f"{self.program} {name}"), **options)
        except TabflowError as error:
            print(f"{self.program}: {error}", file=sys.stderr)
            return 1
        return 0

    def _parser(self) -> argparse.ArgumentParser:
        parser = argparse.ArgumentParser(
            prog=self.program, description=self.description
        )
        commands = parser.add_subparsers(
            dest="command", metavar="COMMAND", required=True
        )
        for name, function in self.commands.items():
            command = commands.add_parser(
                name, help=function.__doc__, description=function.__doc__
            )
            for parameter in list(inspect.signature(function).parameters.values())[1:]:
                command.add_argument(
                    f"--{_to_kebab_case(parameter.name)}",
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                    **self.options[parameter.name],
                )
        return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
