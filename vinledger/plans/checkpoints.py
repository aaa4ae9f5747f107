"""Persistent stage checkpoints that let a restarted job skip completed stages."""

import json
import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from vinledger.sources import files

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 4

# Query plan and output directory errors would recur on every retry.
_NON_RETRYABLE_ERRORS = (AnalysisException, FileExistsError)


@dataclass(frozen=True)
class StageCheckpoints:
    """Checkpoints for the stages completed under `root`, stored in `<root>/receipts`.

    A checkpoint is invalidated before its stage writes anything and saved once the stage succeeds.
    It records the input `fingerprint` and the size of each output, so partial outputs and outputs
    built from different inputs are never treated as complete.
    """

    spark: SparkSession
    root: str
    fingerprint: str
    retry_seconds: float = 5.0

    def finished_outputs(self, stage: str) -> list[str] | None:
        """Return the stage's output paths if its fingerprint and output sizes match, else None."""
        checkpoint = read_checkpoint(self.spark, self.root, stage)
        if not checkpoint:
            return None
        outputs = checkpoint["outputs"]
        is_valid = (
            checkpoint["inputs"] == self.fingerprint and self._sizes(outputs) == outputs
        )
        return list(outputs) if is_valid else None

    def complete(self, stage: str, run_stage: Callable[[], Iterable[str]]) -> None:
        """Try `run_stage` up to `MAX_ATTEMPTS` times and write a checkpoint on success.

        `run_stage` must return its output paths relative to `root`.
        """
        path = _checkpoint_path(self.root, stage)
        files.write_bytes(self.spark, path, b"")
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                outputs = run_stage()
                break
            except Exception as error:
                if attempt == MAX_ATTEMPTS or isinstance(error, _NON_RETRYABLE_ERRORS):
                    raise
                log.warning("Stage %s broke on attempt %d: %s", stage, attempt, error)
                time.sleep(self.retry_seconds)
        checkpoint = {
            "inputs": self.fingerprint,
            "attempt": attempt,
            "outputs": self._sizes(outputs),
        }
        files.write_bytes(self.spark, path, json.dumps(checkpoint).encode())

    def _sizes(self, outputs: Iterable[str]) -> dict[str, int | None]:
        return {
            path: files.get_size_bytes(self.spark, files.join(self.root, path))
            for path in outputs
        }


def read_checkpoint(spark: SparkSession, root: str, stage: str) -> dict | None:
    """Return a stage's `inputs`, `attempt` and `outputs`, or None if it has not completed."""
    try:
        return json.loads(files.read_bytes(spark, _checkpoint_path(root, stage)) or b"")
    except ValueError:
        return None


def _checkpoint_path(root: str, stage: str) -> str:
    return files.join(root, "receipts", f"{stage}.json")
