"""What a job hands back, and counting rows as they pass instead of scanning for them."""

import logging
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

logger = logging.getLogger("ticketgrid")


@dataclass(frozen=True)
class JobResult:
    """A job's main output as read back from storage, and the figures it reports."""

    rows: DataFrame
    figures: dict[str, float | None] = field(default_factory=dict)


def finish_job(job: str, rows: DataFrame, **figures: float | None) -> JobResult:
    """Log a job's figures and wrap up its result."""
    logger.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in figures.items())
    )
    return JobResult(rows, figures)


class RowCounter:
    """Counts the rows at chosen points of a plan, during the write that runs it.

    The counts are for reporting only: a task that is run again may be counted again.
    """

    def __init__(self) -> None:
        self._watched: dict[str, tuple[Observation, DataFrame]] = {}

    def watch(self, name: str, rows: DataFrame) -> DataFrame:
        """The same rows, counted under `name` when they are computed."""
        observation = Observation()
        self._watched[name] = (observation, rows)
        return rows.observe(observation, F.count("*").alias("rows"))

    def counts(self) -> dict[str, int]:
        """The counts by name. Call it once the plan has run."""
        return {name: self._count(*watched) for name, watched in self._watched.items()}

    @staticmethod
    def _count(observation: Observation, rows: DataFrame) -> int:
        try:
            return observation.get["rows"]
        except (Py4JJavaError, KeyError):
            # A branch that turns out empty is cut from the running plan, its observations with it.
            return rows.count()
