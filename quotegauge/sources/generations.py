"""Atomically replace a directory's contents so readers never see partial or missing data."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from quotegauge.sources import filesystem

_GENERATION_PATTERN = re.compile(r"generation-(\d+)")

# Marker files. A published generation supersedes all earlier ones, except for the subdirectories
# listed in its _KEPT manifest. An opened generation appends to them.
_PUBLISHED = "_PUBLISHED"
_KEPT_MARKER = "_KEPT"
_OPENED_MARKER = "_OPENED"


@dataclass(frozen=True)
class Generations:
    """Versioned subdirectories of ``root``. Readers use the latest published generation.

    Spark's overwrite mode deletes before it writes, so an interrupted run would lose data.
    Instead, a rewrite goes to a new subdirectory and is committed by creating a marker file.
    The previous generation is retained because readers may still be using it.
    """

    spark: SparkSession
    root: str

    def _folder(self, generation: int) -> str:
        return f"{self.root}/generation-{generation:06d}"

    def _numbers(self) -> list[int]:
        matches = map(
            _GENERATION_PATTERN.fullmatch, filesystem.list_dir(self.spark, self.root)
        )
        return sorted(int(match.group(1)) for match in matches if match)

    def _was_published(
        self, generation_dir: str, as_of: datetime | None = None
    ) -> bool:
        marker = f"{generation_dir}/{_PUBLISHED}"
        if not filesystem.exists(self.spark, marker):
            return False
        return (
            as_of is None
            or filesystem.get_modification_time(self.spark, marker) <= as_of
        )

    def live(self) -> list[str]:
        """Return the generation directories to read, oldest first. Generation 0 needs no marker."""
        live_dirs = []
        for generation in reversed(self._numbers()):
            generation_dir = self._folder(generation)
            if generation == 0 or self._was_published(generation_dir):
                return [generation_dir, *live_dirs]
            if filesystem.exists(self.spark, f"{generation_dir}/{_OPENED_MARKER}"):
                live_dirs.insert(0, generation_dir)
        return live_dirs

    def kept_by(self, generation_dir: str) -> list[str]:
        """Return the subdirectories that this generation retains from earlier generations."""
        if not filesystem.exists(self.spark, f"{generation_dir}/{_KEPT_MARKER}"):
            return []
        relative_paths = filesystem.read_text(
            self.spark, f"{generation_dir}/{_KEPT_MARKER}"
        ).split()
        return [f"{self.root}/{path}" for path in relative_paths]

    def exist(self) -> bool:
        """Return whether a readable generation exists."""
        return bool(self.live())

    def current(self) -> str:
        """Return the latest live generation directory, which is the target for appends."""
        return (self.live() or [self._folder(0)])[-1]

    def publish(
        self, write: Callable[[str], Iterable[str] | None], divert_appends: bool = False
    ) -> str:
        """Populate a new generation with ``write``, supersede earlier ones and return its path.

        ``write`` may return subdirectories of earlier generations to retain. With
        ``divert_appends``, a later generation is opened first so that concurrent appends survive
        the rewrite.
        """
        generation = max(self._numbers(), default=0) + 1
        if divert_appends:
            filesystem.ensure_dir(self.spark, self._folder(generation + 1))
            filesystem.write_text(
                self.spark, f"{self._folder(generation + 1)}/{_OPENED_MARKER}", ""
            )
        generation_dir = self._folder(generation)
        if retained_paths := [
            path.removeprefix(f"{self.root}/") for path in write(generation_dir) or ()
        ]:
            filesystem.write_text(
                self.spark,
                f"{generation_dir}/{_KEPT_MARKER}",
                "\n".join(retained_paths),
            )
        filesystem.write_text(self.spark, f"{generation_dir}/{_PUBLISHED}", "")
        return generation_dir

    def superseded(self, as_of: datetime | None = None) -> list[str]:
        """Return the paths that new readers no longer use, optionally as of a given time."""
        generation_dirs = [self._folder(generation) for generation in self._numbers()]
        while generation_dirs and not self._was_published(generation_dirs[-1], as_of):
            generation_dirs.pop()
        retained_paths = (
            set(self.kept_by(generation_dirs.pop())) if generation_dirs else set()
        )
        superseded_paths = []
        for generation_dir in generation_dirs:
            names = filesystem.list_dir(self.spark, generation_dir)
            data_paths = {
                f"{generation_dir}/{name}" for name in names if not name.startswith("_")
            }
            superseded_paths += (
                sorted(data_paths - retained_paths)
                if data_paths & retained_paths
                else [generation_dir]
            )
        return superseded_paths
