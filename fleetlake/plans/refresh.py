"""Full refresh of the ingestion, organization and query layers from the source, resumable at any point."""

from collections.abc import Iterable
from dataclasses import dataclass

from fleetlake.plans.ingest import ingest
from fleetlake.plans.organize import organize
from fleetlake.plans.publish import ALL_DATASETS, publish
from fleetlake.plans.run import REFRESH_LABEL, Dataset, Outcome, Run, RunFailed
from fleetlake.schema import CORE_TABLES, ORGANIZED_TABLES, SOURCE_TABLES
from fleetlake.sources.lake import Lake, Layer
from fleetlake.sources.tables import Tables

ATTEMPT_LABEL = "attempt"


@dataclass(frozen=True)
class RefreshResult:
    """The result of one refresh attempt. Refresh and attempt numbers start at 1."""

    number: int
    attempt: int
    outcomes: list[Outcome]
    unpublished: list[Outcome]

    @property
    def failures(self) -> list[Outcome]:
        """The core tables and query layer datasets that were not refreshed. Non-core source tables are optional."""
        return [
            outcome
            for outcome in self.outcomes
            if not outcome.stored and outcome.dataset in CORE_TABLES
        ] + self.unpublished

    def raise_for_failures(self) -> None:
        if self.failures:
            raise RunFailed(self.failures)

    def raise_if_unpublished(self) -> None:
        """Raise if the query layer is incomplete. A failed table with no downstream datasets does not trigger this."""
        if self.unpublished:
            raise RunFailed(
                [outcome for outcome in self.outcomes if not outcome.stored]
            )


class _RefreshLog:
    """Track progress in one folder per refresh, with a marker file for each attempt and a completion marker."""

    def __init__(self, layer: Layer):
        self._files = layer.files
        self._root = f"{layer.root}/_refreshes"

    def begin(self, resume: bool) -> tuple[int, int]:
        refresh_number = max(map(int, self._files.folders(self._root)), default=0)
        if (
            not resume
            or refresh_number == 0
            or self._files.exists(f"{self._root}/{refresh_number}/finished.json")
        ):
            refresh_number += 1
        attempt = 1
        while self._files.exists(
            marker_path := f"{self._root}/{refresh_number}/attempt-{attempt}.json"
        ):
            attempt += 1
        self._files.write_json(
            marker_path, {REFRESH_LABEL: refresh_number, ATTEMPT_LABEL: attempt}
        )
        return refresh_number, attempt

    def finish(self, refresh_number: int, outcomes: list[Outcome]) -> None:
        self._files.write_json(
            f"{self._root}/{refresh_number}/finished.json",
            [vars(outcome) for outcome in outcomes],
        )


def refresh(
    source: Tables,
    lake: Lake,
    tables: Iterable[str] = SOURCE_TABLES,
    datasets: Iterable[Dataset] = ALL_DATASETS,
    resume: bool = False,
    workers: int = 8,
) -> RefreshResult:
    """Ingest ``tables``, organize those listed in ``ORGANIZED_TABLES``, and publish ``datasets``.

    Datasets downstream of a failure are skipped and keep their existing data. With ``resume``, an interrupted
    or failed refresh continues without rewriting the datasets it already completed.
    If the last refresh completed, ``resume`` starts a new one.
    """
    tables = list(tables)
    refresh_log = _RefreshLog(lake.ingestion)
    refresh_number, attempt = refresh_log.begin(resume)
    run = Run(workers, {REFRESH_LABEL: refresh_number, ATTEMPT_LABEL: attempt})

    ingest(run, source, lake.ingestion, tables)
    organize(
        run,
        lake.ingestion,
        lake.organization,
        [table for table in tables if table in ORGANIZED_TABLES],
    )
    unpublished = [
        outcome
        for outcome in publish(run, lake.organization, lake.query, datasets)
        if not outcome.stored
    ]

    result = RefreshResult(refresh_number, attempt, run.outcomes, unpublished)
    if not result.failures:
        refresh_log.finish(refresh_number, run.outcomes)
    return result
