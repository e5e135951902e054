"""Dataset version history: list, read, roll back and expire versions.

Each full overwrite of a dataset creates a version, which later updates modify in place. An expired version can no
longer be read or restored. Its files are deleted only if the current run wrote them; the library never deletes
pre-existing files. Other expired folders are reported so they can be removed with the storage system's own tools.
"""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame

from fleetlake.sources.lake import Layer

EXPIRED_MARKER = ".expired"


class VersionState(StrEnum):
    CURRENT = "current"
    KEPT = "kept"
    EXPIRED = "expired"


@dataclass(frozen=True)
class Version:
    """A dataset version. Versions are numbered from 1 in creation order."""

    number: int
    state: VersionState
    folder: str


class VersionUnavailable(LookupError):
    """Raised when a version has expired or never existed."""


def versions(layer: Layer, dataset: str) -> list[Version]:
    """Return the dataset's full version history. Like a write, this first completes any interrupted swap."""
    metadata, history = layer.recover(dataset), {}
    for folder, replaced_version in layer.past_writes(dataset).items():
        if replaced_version is not None:
            is_expired = layer.files.exists(
                folder + EXPIRED_MARKER
            ) or not layer.files.exists(folder)
            history[replaced_version] = (
                VersionState.EXPIRED if is_expired else VersionState.KEPT
            ), folder
    if layer.has(dataset):
        history[(metadata and metadata.version) or "latest"] = (
            VersionState.CURRENT,
            layer.path(dataset),
        )
    return [
        Version(number, *history[version_id])
        for number, version_id in enumerate(history, start=1)
    ]


def read_version(layer: Layer, dataset: str, number: int) -> DataFrame:
    return layer.read_folder(_get_available_version(layer, dataset, number).folder)


def roll_back(layer: Layer, dataset: str, number: int) -> None:
    """Restore a retained version as the current one, using only renames. The version it replaces is retained."""
    version = _get_available_version(layer, dataset, number)
    if version.state is VersionState.KEPT:
        layer.put_in_place(dataset, version.folder)


def expire(layer: Layer, dataset: str, keep: int) -> list[str]:
    """Expire all versions except the current one and the ``keep`` highest-numbered; return the folders left to delete.

    Replaced partitions cannot be restored and are also expired. Nothing under ``_staging`` is touched, so
    in-progress writes are safe.
    """
    if keep < 0:
        raise ValueError("keep must not be negative")
    history = versions(layer, dataset)
    retained = {
        v.folder
        for v in history
        if v.number > len(history) - keep and v.state is VersionState.KEPT
    }
    expired = [
        folder
        for folder in layer.past_writes(dataset)
        if folder not in retained and layer.files.exists(folder)
    ]
    for folder in expired:
        if not layer.files.exists(folder + EXPIRED_MARKER):
            layer.files.write_bytes(folder + EXPIRED_MARKER, b"")
    return [folder for folder in expired if not layer.remove_if_own(folder)]


def _get_available_version(layer: Layer, dataset: str, number: int) -> Version:
    for version in versions(layer, dataset):
        if version.number == number and version.state is not VersionState.EXPIRED:
            return version
    raise VersionUnavailable(
        f"Version {number} of {dataset} has expired or never existed"
    )
