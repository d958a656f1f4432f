"""Steps of a workflow that each write a folder, so a run that was stopped goes on where it ended."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class SavedSteps:
    """The finished steps under ``root``.  Nothing is overwritten: a step that was cut short is written anew beside its remains."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def finished(self, name: str) -> list[str]:
        """The folders of the finished steps that ``name``, a glob, matches, in order; of a step done twice the first."""
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}-*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks)
        steps = {}
        for path in sorted(str(x.getPath().getParent()) for x in found or []):
            steps.setdefault(path.rsplit("-", 1)[0], path)
        return list(steps.values())

    def step(self, name: str, write: Callable[[str], object]) -> str:
        """The folder of a finished step; ``write`` is called with a new one if there is none yet."""
        done = self.finished(name)
        if done:
            return done[0]
        path = f"{self.root}/{name}-{uuid.uuid4().hex}"
        write(path)
        return path
