"""Helpers for building small synthetic corpora and inspecting Spark results."""

import random
import uuid

from neurotab.sources.tables import create_small_df


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (`doc_id`, `text`) pairs, or from texts with their zero-based index as the ID."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_small_df(spark, pairs, "doc_id long, text string").repartition(
        partitions
    )


def words(count, seed):
    """Generate random words of three to eight letters."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def make_sentence(n_words, seed):
    """Generate a single-line sentence of random words."""
    return " ".join(words(n_words, seed)).capitalize() + "."


def make_templated_texts(count):
    """Generate 200-word texts from one template with 12 slots, each filled with one of 8 words."""
    rng = random.Random(0)
    template = words(200, 0)
    slot_values = words(8, 1)
    return [
        " ".join(
            rng.choice(slot_values) if i % 16 == 9 else word
            for i, word in enumerate(template)
        )
        for _ in range(count)
    ]


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by `key`, asserting that it is unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def capture_physical_plans(spark, action):
    """Run `action` and return the physical plan of every query it executes."""
    store = spark._jsparkSession.sharedState().statusStore()

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList()

    baseline_id = (
        previous.last().executionId()
        if (previous := list_executions()).nonEmpty()
        else -1
    )
    action()
    latest_id = list_executions().last().executionId()
    return [
        store.execution(i).get().physicalPlanDescription()
        for i in range(baseline_id + 1, latest_id + 1)
    ]


def measure_shuffle_bytes(spark, action):
    """Run `action` and return the total shuffle write bytes across its jobs."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    )
