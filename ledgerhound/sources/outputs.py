"""Atomic publication of job output using versioned manifests.

A job writes to a new folder and then publishes a small manifest that lists the current
folders. Readers use the latest manifest, so they see either the old snapshot or the new one, even
if a job fails partway. Nothing is overwritten or deleted, so earlier snapshots remain available
for audits. Each location supports one writer at a time.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from ledgerhound.distributed.files import HadoopFileSystem


@dataclass(frozen=True)
class Manifest:
    """A published snapshot: its data folders and the metadata (``notes``) that tracks job progress."""

    version: int = 0
    folders: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)


class Output:
    """A versioned output location that is updated only by publishing a manifest."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, location)
        self.location = self._files.absolute(location)
        self._seen = 0

    def manifest(self) -> Manifest:
        """Return the latest manifest. Files written by an external tool count as version 0."""
        version = self._newest_version()
        if not version:
            return Manifest(
                folders=[self.location] if self._files.names(self.location) else []
            )
        content = json.loads(self._files.read_text(self._manifest_path(version)))
        folders = [self._resolved(folder) for folder in content["folders"]]
        return Manifest(content["version"], folders, content["notes"])

    def new_folder(self) -> str:
        """Return a unique staging folder path, which readers ignore until it is published."""
        return f"{self.location}/_data/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"

    def publish(
        self,
        base_manifest: Manifest,
        folders: Sequence[str],
        notes: Mapping[str, Any] | None = None,
    ) -> Manifest:
        """Publish ``folders`` as the next version. Fails if ``base_manifest`` is no longer the latest."""
        manifest = Manifest(
            base_manifest.version + 1,
            list(folders),
            {**base_manifest.notes, **(notes or {})},
        )
        content = {
            "version": manifest.version,
            "folders": [self._relative(folder) for folder in folders],
            "notes": manifest.notes,
        }
        self._files.create_text(
            self._manifest_path(manifest.version), json.dumps(content, indent=1)
        )
        return manifest

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a staging folder that replaces the current content if the block succeeds."""
        base_manifest = self.manifest()
        folder = self.new_folder()
        yield folder
        self.publish(base_manifest, [folder])

    def current_folder(self) -> str:
        """Return the most recently published folder."""
        folders = self.manifest().folders
        if not folders:
            raise FileNotFoundError(f"Nothing has been published at {self.location}")
        return folders[-1]

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_manifests/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search from the last one seen (versions have no gaps)."""
        step, expanding = 1, True
        while step:
            found = self._files.exists(self._manifest_path(self._seen + step))
            self._seen, expanding = self._seen + step * found, expanding and found
            step = 2 * step if expanding else step // 2
        return self._seen

    def _relative(self, folder: str) -> str:
        is_under_location = f"{folder}/".startswith(f"{self.location}/")
        return "." + folder.removeprefix(self.location) if is_under_location else folder

    def _resolved(self, folder: str) -> str:
        return self.location + folder[1:] if folder.startswith(".") else folder
