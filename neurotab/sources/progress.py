"""Durable checkpoints for iterative jobs: one small Parquet file per completed step."""

import json
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from neurotab.sources import folders


class CheckpointLog:
    """Model state checkpoints keyed by step number. The folder can be read as a Parquet table while the job runs.

    `run` identifies the settings and input data. Reading a checkpoint from a different run raises `ValueError`.
    """

    def __init__(self, spark: SparkSession, folder: str, run: Mapping[str, object]):
        self.spark = spark
        self.folder = folder
        self._run = json.dumps(run, sort_keys=True).encode()

    def has(self, step: int) -> bool:
        """Return whether `step` is committed."""
        return folders.exists(self.spark, self._path(step))

    def commit(self, step: int, records: list[dict]) -> None:
        """Write a step's records atomically."""
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist(records, metadata={"run": self._run}), buffer
        )
        folders.write_atomically(
            self.spark, self._path(step), buffer.getvalue().to_pybytes()
        )

    def read(self, step: int) -> list[dict]:
        """Read the records of a committed step."""
        table = pq.ParquetFile(
            pa.BufferReader(folders.read_bytes(self.spark, self._path(step)))
        ).read()
        if table.schema.metadata[b"run"] != self._run:
            raise ValueError(
                f"{self.folder} holds the progress of other settings or rows. Choose a new folder."
            )
        return table.to_pylist()

    def steps(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        names = folders.list_names(self.spark, self.folder, "step-*.parquet")
        return sorted(
            int(name.removeprefix("step-").removesuffix(".parquet")) for name in names
        )

    def latest(self) -> list[dict]:
        """Return the records of the latest committed step, or an empty list if no step is committed."""
        steps = self.steps()
        return self.read(steps[-1]) if steps else []

    def _path(self, step: int) -> str:
        return f"{self.folder}/step-{step:08d}.parquet"
