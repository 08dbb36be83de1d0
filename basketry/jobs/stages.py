"""Run a job as a sequence of stages, skipping completed ones on resume."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from basketry.functions.thresholds import (
    DEFAULT_MIN_CONFIDENCE,
    DEFAULT_MIN_SUPPORT,
    validate_fraction,
    validate_positive,
)
from basketry.sources.files import Location, digest

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOptions:
    """Runtime options for a job.

    ``strict`` fails on invalid input instead of quarantining it. Existing outputs raise an error unless ``overwrite``
    is set to replace them, or ``resume`` is set to reuse complete, up-to-date outputs and replace the rest.
    ``num_partitions`` sets the parallelism for counting itemsets and ``match_partitions`` for matching users to rules,
    regardless of the number of input splits.
    """

    min_support: float = DEFAULT_MIN_SUPPORT
    min_confidence: float = DEFAULT_MIN_CONFIDENCE
    num_partitions: int | None = None
    strict: bool = False
    overwrite: bool = False
    resume: bool = False
    match_partitions: int | None = None

    def __post_init__(self) -> None:
        validate_fraction("min_support", self.min_support)
        validate_fraction("min_confidence", self.min_confidence)
        validate_positive("num_partitions", self.num_partitions)
        validate_positive("match_partitions", self.match_partitions)

    @property
    def may_replace(self) -> bool:
        """Whether existing outputs may be overwritten."""
        return self.overwrite or self.resume


@dataclass(frozen=True)
class Stage:
    """A pipeline step with input and output paths. ``work`` returns the written and quarantined record counts."""

    name: str
    inputs: Sequence[str]
    outputs: Sequence[str]
    parameters: dict
    work: Callable[[], tuple[int, int]]


@dataclass(frozen=True)
class StageReport:
    """Run metrics for a stage."""

    stage: str
    records: int
    quarantined: int
    seconds: float
    reused: bool


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], work_dir: str, options: JobOptions
) -> list[StageReport]:
    """Validate all input and output paths, then run the stages in order."""
    output_paths = {path for stage in stages for path in stage.outputs}
    for path in (
        path for stage in stages for path in stage.inputs if path not in output_paths
    ):
        if not Location(spark, path).matches_anything():
            raise FileNotFoundError(f"Input {path} does not exist")
    if not options.may_replace:
        for path in sorted(output_paths):
            Location(spark, path).require_absent()
    return [_run_stage(spark, stage, work_dir, options.resume) for stage in stages]


def _run_stage(
    spark: SparkSession, stage: Stage, work_dir: str, resume: bool
) -> StageReport:
    """Run a stage and write its completion marker, or skip it when resuming and the marker exists.

    The marker name is a hash of the stage's parameters and its input and output fingerprints. Any change to these,
    including a partially written output, invalidates the marker.
    """
    start_time = time.monotonic()
    input_fingerprints = {
        path: Location(spark, path).fingerprint() for path in stage.inputs
    }

    def get_state_and_marker() -> tuple[dict, Location]:
        output_fingerprints = {
            path: Location(spark, path).fingerprint() for path in stage.outputs
        }
        state = {
            "parameters": stage.parameters,
            "inputs": input_fingerprints,
            "outputs": output_fingerprints,
        }
        return state, Location(
            spark, f"{work_dir}/stages/{stage.name}-{digest(state)}.json"
        )

    _, marker = get_state_and_marker()
    reused = resume and marker.exists()
    if reused:
        counts = marker.read_json()["counts"]
    else:
        counts = stage.work()
        state, marker = get_state_and_marker()
        marker.publish(
            lambda path: Location(spark, path).write_json({**state, "counts": counts})
        )
    report = StageReport(
        stage.name, *counts, seconds=time.monotonic() - start_time, reused=reused
    )
    log.info("%s", report)
    return report
