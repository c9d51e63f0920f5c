"""Path layout for each kind of output under a job's output directory."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from mostrador.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """An output directory that multiple jobs can share. Jobs write to named subdirectories, never to the root."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> Warehouse:
        """Return the warehouse at ``output_dir``, defaulting to a new one under the session's checkpoint directory."""
        if output_dir:
            return cls(str(output_dir).rstrip("/"))
        root = new_scratch_path(spark, "output")
        log.info("outputs go to %s", root)
        return cls(root)

    @property
    def raw(self) -> str:
        """The landing directory for sources in their original formats."""
        return f"{self.root}/raw"

    def dataset(self, name: str) -> str:
        """Return the path of a cleaned dataset that is overwritten in full."""
        return f"{self.root}/procesado/{name}"

    def report(self, name: str) -> str:
        """Return the path of a stored report."""
        return f"{self.root}/reportes/{name}"

    def collection(self, name: str) -> str:
        """Return the path of a JSON document collection."""
        return f"{self.root}/documentos/{name}"

    def quarantine(self, name: str) -> str:
        """Return the path for quarantined input and its rejection reasons."""
        return f"{self.root}/cuarentena/{name}"

    def tables(self, name: str) -> str:
        """Return the path of the tables maintained by one incremental or streaming job."""
        return f"{self.root}/tablas/{name}"

    def progress(self, name: str) -> str:
        """Return the path of the checkpoint state a job needs to resume."""
        return f"{self.root}/progreso/{name}"
