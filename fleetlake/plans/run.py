"""Write multiple datasets in one run, reporting failures and skipping only their downstream dependents."""

import logging
from collections.abc import Callable, Container, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from enum import StrEnum
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from fleetlake.schema import LOOKUP_SCHEMAS
from fleetlake.session import create_small_df
from fleetlake.sources.lake import Layer
from fleetlake.sources.partitioned import Partitioning
from fleetlake.sources.tables import Tables

log = logging.getLogger(__name__)

REFRESH_LABEL = "refresh"
GAPS_LABEL = "gaps"


@dataclass(frozen=True)
class Dataset:
    """A dataset definition. ``build`` takes one DataFrame for each name in ``inputs``.

    A failed ``optional`` input falls back to its last successful write, or to an empty DataFrame. The dataset is
    skipped if any other input or any table in ``requires`` fails. With ``ordered_by``, rows are sorted within their
    existing Spark partitions; without it, a partitioned dataset is first repartitioned by output partition.
    """

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    partitioning: Partitioning | None = None
    ordered_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    requires: tuple[str, ...] = ()

    def arrange(self, df: DataFrame) -> DataFrame:
        """Apply the dataset's partitioning and sort order before writing."""
        if self.ordered_by:
            return (
                self.partitioning.tag(df) if self.partitioning else df
            ).sortWithinPartitions(*self.ordered_by)
        return self.partitioning.arrange(df) if self.partitioning else df


class NotApplicable(Exception):
    """Raised by ``build`` when a dataset does not apply to its inputs. The dataset is marked skipped, not failed."""


class Status(StrEnum):
    WRITTEN = "written"
    KEPT = "kept"
    SKIPPED = "skipped"
    FAILED = "failed"


class InputGap(StrEnum):
    STALE = "stale"
    MISSING = "missing"


@dataclass(frozen=True)
class Outcome:
    """The result for one dataset. ``reason`` explains a failure or skip; ``gaps`` lists stale or missing inputs."""

    layer: str
    dataset: str
    status: Status
    row_count: int | None = None
    column_count: int | None = None
    reason: str | None = None
    gaps: Mapping[str, InputGap] = field(default_factory=dict)

    @property
    def stored(self) -> bool:
        return self.status in (Status.WRITTEN, Status.KEPT)


class RunFailed(RuntimeError):
    """Raised when required datasets were not written."""

    def __init__(self, outcomes: list[Outcome]):
        super().__init__(
            "; ".join(f"{o.layer}/{o.dataset} {o.status}: {o.reason}" for o in outcomes)
        )
        self.outcomes = outcomes


class Run:
    """Writes up to ``workers`` datasets concurrently so that small ones do not underutilize the cluster.

    ``labels`` are stored with every dataset. If they include a refresh ID, datasets that an earlier
    attempt completed under the same ID are not rewritten.
    """

    def __init__(self, workers: int = 8, labels: Mapping[str, Any] | None = None):
        self.workers = workers
        self.labels = dict(labels or {})
        self.outcomes: list[Outcome] = []

    def write(
        self, source: Tables, target: Layer, datasets: Iterable[Dataset]
    ) -> list[Outcome]:
        """Build mutually independent datasets from ``source`` and overwrite them in ``target``."""
        if self.workers == 1:
            outcomes = [self._attempt(source, target, dataset) for dataset in datasets]
        else:
            # Every thread gets its own copy of the caller's job group, scheduler pool and tags.
            with ThreadPoolExecutor(self.workers) as pool:
                futures = [
                    pool.submit(
                        inheritable_thread_target(target.spark)(self._attempt),
                        source,
                        target,
                        dataset,
                    )
                    for dataset in datasets
                ]
            outcomes = [future.result() for future in futures]
        self.outcomes += outcomes
        return outcomes

    def raise_for_failures(self, allowed_failures: Container[str] = ()) -> None:
        """Raise if any dataset not in ``allowed_failures`` failed. Call this after all writes have finished."""
        if any(
            outcome.status is Status.FAILED and outcome.dataset not in allowed_failures
            for outcome in self.outcomes
        ):
            raise RunFailed(
                [outcome for outcome in self.outcomes if not outcome.stored]
            )

    def _attempt(self, source: Tables, target: Layer, dataset: Dataset) -> Outcome:
        try:
            return self._write(source, target, dataset)
        except NotApplicable as reason:
            log.warning("Skipped %s/%s: %s", target.name, dataset.name, reason)
            return Outcome(
                target.name, dataset.name, Status.SKIPPED, reason=str(reason)
            )
        except Exception as error:
            log.error("Could not write %s/%s: %s", target.name, dataset.name, error)
            message = str(error).split("\n\tat ")[0]
            return Outcome(
                target.name,
                dataset.name,
                Status.FAILED,
                reason=f"{type(error).__name__}: {message}",
            )

    def _write(self, source: Tables, target: Layer, dataset: Dataset) -> Outcome:
        if refresh_id := self.labels.get(REFRESH_LABEL):
            metadata = target.recover(dataset.name)
            if (
                metadata
                and metadata.labels.get(REFRESH_LABEL) == refresh_id
                and GAPS_LABEL not in metadata.labels
            ):
                return Outcome(
                    target.name,
                    dataset.name,
                    Status.KEPT,
                    metadata.rows_written,
                    len(metadata.schema),
                )

        latest_outcomes = {outcome.dataset: outcome for outcome in self.outcomes}
        failed_datasets = {
            name for name, outcome in latest_outcomes.items() if not outcome.stored
        }
        if failed_dependencies := sorted(
            failed_datasets
            & ({*dataset.inputs, *dataset.requires} - {*dataset.optional})
        ):
            raise NotApplicable(
                f"{', '.join(failed_dependencies)} could not be refreshed"
            )

        gaps = {
            name: InputGap.STALE for name in dataset.optional if name in failed_datasets
        }

        def read_input(name: str) -> DataFrame:
            try:
                return source.read(name)
            except FileNotFoundError:
                if name not in dataset.optional:
                    raise
                gaps[name] = InputGap.MISSING
                return create_small_df(target.spark, [], LOOKUP_SCHEMAS[name])

        df = dataset.arrange(dataset.build(*map(read_input, dataset.inputs)))
        labels = {**self.labels, GAPS_LABEL: gaps} if gaps else self.labels
        row_count = target.overwrite(
            dataset.name,
            df,
            dataset.partitioning and dataset.partitioning.column,
            labels,
        )
        log.info(
            "Wrote %d rows to %s/%s as %s",
            row_count,
            target.name,
            dataset.name,
            df.schema.simpleString(),
        )
        return Outcome(
            target.name,
            dataset.name,
            Status.WRITTEN,
            row_count,
            len(df.columns),
            gaps=gaps,
        )
