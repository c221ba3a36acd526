"""Registry of the jobs and reports exposed as CLI commands."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Command = TypeVar("Command", bound=Callable[..., DataFrame])

COMMANDS: dict[str, Callable[..., DataFrame]] = {}


def command(function: Command) -> Command:
    """Register a function that takes ``(spark, source, ...)`` as ``python -m tieout <function name>``."""
    COMMANDS[function.__name__] = function
    return function
