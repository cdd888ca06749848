"""Write-ahead logs of planned and committed steps, so reruns skip completed work."""

from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tillcast.sources.files import exists, glob_paths, read_json, write_json

# Maximum number of files per step; larger listings are split across several steps.
_FILES_PER_STEP = 10_000


class WriteAheadLog:
    """A log of sequential steps, each recorded before it runs and committed afterwards."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def steps(self, plan_next_step: Callable[[Any], Any]) -> Iterator[tuple[int, Any]]:
        """Yield ``(step_id, entry)`` for any uncommitted step, then for each newly planned step.

        ``plan_next_step`` receives the last committed entry, or None, and returns a falsy value
        to stop. A step is committed only when the caller requests the next one, so processing
        must be idempotent.
        """
        step_id = len(glob_paths(self._spark, f"{self._folder}/finished/*.json"))
        entry = (
            read_json(self._spark, self._path("noted", step_id)) if step_id else None
        )
        while True:
            step_id += 1
            if exists(self._spark, self._path("noted", step_id)):
                entry = read_json(self._spark, self._path("noted", step_id))
            elif entry := plan_next_step(entry):
                write_json(self._spark, self._path("noted", step_id), entry)
            else:
                return
            yield step_id, entry
            write_json(self._spark, self._path("finished", step_id), step_id)

    def _path(self, state: str, step_id: int) -> str:
        return f"{self._folder}/{state}/{step_id:08}.json"


class FileWriteAheadLog(WriteAheadLog):
    """A write-ahead log that assigns each new file to exactly one step."""

    def pending(self, files_df: DataFrame) -> Iterator[tuple[int, list[str]]]:
        """Iterate over the ID and file names of each pending step.

        ``files_df`` must have a single column listing all file names.
        """

        def plan_next_step(last_entry: dict | None) -> dict | None:
            new_files_df = files_df.toDF("name").distinct()
            if last_entry:
                reader = self._spark.read.schema("files array<string>")
                log_df = reader.json(f"{self._folder}/noted/*.json", multiLine=True)
                new_files_df = new_files_df.subtract(log_df.select(explode("files")))
            file_names = [
                row.name for row in new_files_df.orderBy("name").take(_FILES_PER_STEP)
            ]
            return {"files": file_names} if file_names else None

        return (
            (step_id, entry["files"]) for step_id, entry in self.steps(plan_next_step)
        )
