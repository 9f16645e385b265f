"""State of iterative jobs, saved after every round so a rerun can resume.

Each round's tables are written under ``<root>/round=NNNNN/<name>`` and a
``_DONE`` marker is written last, so a round that was cut off midway is
ignored on restart. Reading a saved table back also cuts the lineage that
would otherwise grow with every round. Without a root, rounds are kept with
``DataFrame.checkpoint`` in the session's checkpoint folder instead, which
cuts lineage but does not survive the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.session import checkpointed, list_children, path_exists, read_marker, write_marker


class RoundStore:
    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None

    def _dir(self, round_no: int) -> str:
        return f"{self.root}/round={round_no:05d}"

    def last(self, *names: str) -> int | None:
        """The last round saved completely with all of ``names``, if any."""
        if not self.root or not path_exists(self.spark, self.root):
            return None
        done = [int(name.split("=")[1]) for name in list_children(self.spark, self.root)
                if name.startswith("round=")
                and path_exists(self.spark, f"{self.root}/{name}/_DONE")
                and all(path_exists(self.spark, f"{self.root}/{name}/{t}") for t in names)]
        return max(done) if done else None

    def save(self, round_no: int, note: str = "", **frames: DataFrame) -> dict[str, DataFrame]:
        """Write ``frames`` for ``round_no`` and return them read back."""
        if not self.root:
            return {name: checkpointed(df) for name, df in frames.items()}
        base = self._dir(round_no)
        for name, df in frames.items():
            df.write.mode("overwrite").parquet(f"{base}/{name}")
        write_marker(self.spark, f"{base}/_DONE", note)
        return self.load(round_no, *frames)

    def load(self, round_no: int, *names: str) -> dict[str, DataFrame]:
        base = self._dir(round_no)
        return {name: self.spark.read.parquet(f"{base}/{name}") for name in names}

    def note(self, round_no: int) -> str:
        return read_marker(self.spark, f"{self._dir(round_no)}/_DONE") or ""
