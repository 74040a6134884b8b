"""Tests that results are unchanged when shuffle outputs are lost mid-job, as happens on executor failure."""

import threading
from contextlib import contextmanager

import corpus_pipeline
from tests.tables import as_multiset

JOBS_BETWEEN_FAILURES = 6


@contextmanager
def losing_shuffle_outputs(spark):
    """Every few jobs, simulate losing the worker that holds all shuffle outputs. Yield the affected job ids."""
    jvm_context = spark._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    host = jvm_context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    affected_job_ids = []

    def inject_failures():
        while not stop_event.wait(0.02):
            active_job_ids = status_tracker.getActiveJobsIds()
            if active_job_ids and (
                not affected_job_ids
                or min(active_job_ids) >= affected_job_ids[-1] + JOBS_BETWEEN_FAILURES
            ):
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                affected_job_ids.append(max(active_job_ids))

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


def test_pipeline_packs_same_chunks_contiguously_after_shuffle_loss(
    large_spark, sample_dir
):
    position_cols = ("sequence_id", "offset")
    expected = as_multiset(
        corpus_pipeline.run(large_spark, sample_dir).drop("ids", *position_cols)
    )
    with losing_shuffle_outputs(large_spark) as affected_job_ids:
        packed = (
            corpus_pipeline.run(large_spark, sample_dir)
            .drop("ids")
            .orderBy(*position_cols)
            .collect()
        )
    assert len(affected_job_ids) > 10
    assert as_multiset([row[:-2] for row in packed]) == expected
    sequence_lengths = {}
    for row in packed:
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values()) <= corpus_pipeline.SEQUENCE_TOKENS
