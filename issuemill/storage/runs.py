"""Timestamped run directories that track their progress, so an interrupted run can be resumed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from issuemill.functions.dates import to_naive_utc
from issuemill.storage.datasets import Dataset
from issuemill.storage.files import Folder, join_path

# A run's name is its prefix followed by its run time in this format.
DEFAULT_PREFIX = "Results"
_RUN_TIMESTAMP_FORMAT = "_%d_%m_%Y(%H.%M.%S)"

_STARTED_MARKER = "started.json"
_FINISHED_MARKER = "finished.json"


def run_name(run_time: datetime, prefix: str = DEFAULT_PREFIX) -> str:
    """The dated name of a run, such as 'Results_01_02_2024(09.30.00)'."""
    return prefix + to_naive_utc(run_time).strftime(_RUN_TIMESTAMP_FORMAT)


def _validate_name(name: str) -> str:
    if not name or name[0] in "._" or any(char in name for char in "/\\:*?[]{}"):
        raise ValueError(f"{name!r} cannot name a folder that Spark reads")
    return name


class Run:
    """A directory of named, audited datasets. Markers in `_progress` record which are finished."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        self._progress = Folder(spark, join_path(path, "_progress"))

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        folder: str,
        run_time: datetime,
        prefix: str = DEFAULT_PREFIX,
        name: str | None = None,
    ) -> Run:
        """Start a run under `name` or its timestamped name. An existing run is never reused."""
        run = cls(
            spark, join_path(folder, _validate_name(name or run_name(run_time, prefix)))
        )
        if run.is_started:
            raise FileExistsError(
                f"{run.path} already holds a run; resume it or pick another name"
            )
        run._progress.add_marker(
            _STARTED_MARKER, {"run_time": to_naive_utc(run_time).isoformat()}
        )
        return run

    @classmethod
    def latest(
        cls,
        spark: SparkSession,
        folder: str,
        prefix: str = DEFAULT_PREFIX,
        name: str | None = None,
    ) -> Run | None:
        """Return the run `name` if given, else the latest run with `prefix`, finished or not."""
        names = [name] if name else Folder(spark, folder).names()
        runs = [
            run for n in names if (run := cls(spark, join_path(folder, n))).is_started
        ]
        matching = [
            run for run in runs if name or run.name == run_name(run.run_time, prefix)
        ]
        return max(matching, key=lambda run: run.run_time, default=None)

    @property
    def path(self) -> str:
        return self.folder.path

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def run_time(self) -> datetime:
        """The run time recorded when the run was first started."""
        return datetime.fromisoformat(
            self._progress.read_marker(_STARTED_MARKER)["run_time"]
        )

    @property
    def is_started(self) -> bool:
        return self._progress.has(_STARTED_MARKER)

    @property
    def is_finished(self) -> bool:
        return self._progress.has(_FINISHED_MARKER)

    @property
    def draws_on(self) -> list[str]:
        """The sibling runs that store some of this run's rows and must be retained with it."""
        return (
            self._progress.read_marker(_FINISHED_MARKER).get("draws_on", [])
            if self.is_finished
            else []
        )

    def sibling(self, name: str) -> Run:
        """Return the run with this name in the same parent directory."""
        return Run(
            self.folder.spark, join_path(self.path.rstrip("/").rpartition("/")[0], name)
        )

    def dataset_names(self) -> list[str]:
        """Return the names of finished datasets. A finished run also lists any now missing."""
        if self.is_finished:
            return self._progress.read_marker(_FINISHED_MARKER)["datasets"]
        markers = (name for name in self._progress.names() if name.endswith(".done"))
        return [name.removesuffix(".done") for name in markers]

    def dataset(self, name: str) -> Dataset:
        """Return the storage metadata of a finished dataset."""
        if not self._progress.has(f"{name}.done"):
            raise FileNotFoundError(f"{self.path} has no finished dataset {name!r}")
        return Dataset(**self._progress.read_marker(f"{name}.done"))

    def holds(self, name: str) -> bool:
        """Return whether a dataset is finished and none of its files are missing."""
        return self._progress.has(f"{name}.done") and self.dataset(name).has_its_files(
            self.folder
        )

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Dataset:
        """Write a dataset without committing it, leaving output from earlier attempts in place."""
        candidate_names = (
            _validate_name(name) if n == 1 else f"{name}.attempt{n}" for n in count(1)
        )
        unused_name = next(
            candidate for candidate in candidate_names if not self.folder.has(candidate)
        )
        return Dataset.write(df, self.folder, unused_name, partition_by, audited=True)

    def save(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a dataset and mark it as finished."""
        if self.is_finished:
            raise FileExistsError(f"{self.path} is finished and cannot be changed")
        self._progress.add_marker(
            f"{name}.done", asdict(self.stage(name, df, partition_by))
        )

    def finish(self, draws_on: Sequence[str] = ()) -> None:
        """Mark the run as finished, so readers know it is complete."""
        if not self.is_finished:
            marker = {"datasets": self.dataset_names(), "draws_on": list(draws_on)}
            self._progress.add_marker(_FINISHED_MARKER, marker)

    def read(self, name: str) -> DataFrame:
        """Read a finished dataset."""
        return self.dataset(name).read(self.folder)
