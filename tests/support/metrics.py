"""Collect shuffle metrics from Spark's status store for the jobs run in a ``with`` block."""

from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def costs(spark):
    """Yield an object whose ``shuffled_bytes`` and ``shuffled_rows`` are set when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()

    def iter_stages_newest_first():
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    stage_iter = iter_stages_newest_first()
    baseline_stage_id = stage_iter.next().stageId() if stage_iter.hasNext() else -1
    yield metrics
    stage_iter = iter_stages_newest_first()
    new_stages = []
    while (
        stage_iter.hasNext()
        and (stage := stage_iter.next()).stageId() > baseline_stage_id
    ):
        new_stages.append(stage)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in new_stages)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in new_stages)
