"""Fault injection helpers for testing job recovery."""

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketgrid.sources.http import Fetcher
from ticketgrid.sources.services import LiveService, Service


def delete_last_commit(job_folder: Path) -> None:
    """Simulate a stream crashing after writing its last micro-batch but before committing it."""
    commits_dir = job_folder / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@dataclass(frozen=True)
class FailingService:
    """Service wrapper that fails the job on the first request matching a SQL condition."""

    service: Service
    condition: str = "true"
    is_live: bool = False
    wave_size: int = 1_000

    def answer(self, feed: str, requests: DataFrame, attempt: int = 1) -> DataFrame:
        outage_check = F.assert_true(
            ~F.expr(self.condition.format(attempt=attempt)), "outage"
        ).isNull()
        return self.service.answer(
            feed, requests.checkpoint().filter(outage_check), attempt
        )


def create_failing_live_service(
    request_log: Path, stop_after: int | None = None, status: int = 200
) -> LiveService:
    """Create a live service (batch size 4) that logs URLs and fails after ``stop_after`` calls."""

    def transport(url: str) -> tuple[int, str]:
        if len(request_log.read_text().split()) == stop_after:
            raise RuntimeError("outage")
        with request_log.open("a") as log_file:
            log_file.write(f"{url}\n")
        return (
            status,
            '{"properties": {"parameter": {"PRECTOTCORR": {"20240110": 1.5}}}}',
        )

    request_log.touch()
    return LiveService(Fetcher(1_000, lanes=1, transport=transport), wave_seconds=0.004)
