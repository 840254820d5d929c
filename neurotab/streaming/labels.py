"""Join live messages to round results, which may arrive before or after them and may be corrected later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from neurotab.operators.joins import salted_join
from neurotab.snapshots import ROUND_KEY, winner_label
from neurotab.sources.upsert import UpsertTable
from neurotab.streaming.feeds import deduplicate_messages

# Live matches have adjacent ids, so a batch touches few buckets, and a late result adds just one more.
MATCH_BUCKET = "pmod(shiftright(match_id, 8), 1024)"


class LabelledFeed:
    """Stores each message once with the `label` of its round's latest result (ties go to the highest `result_id`).

    A stream-stream join would need unbounded state on both sides and would pair every message with every result.
    Instead, `arrivals` unions both streams, and `apply` joins each micro-batch to only the stored rounds it affects.
    """

    def __init__(self, messages: DataFrame, results: DataFrame, output_dir: str):
        spark = messages.sparkSession
        ruling = F.struct("decided_at", "result_id", winner_label().alias("label"))
        rulings = results.select(*ROUND_KEY, ruling.alias("ruling"))
        schema = StructType(
            [
                *messages.schema,
                *StructType.fromDDL("label int, previous_label int, is_new boolean"),
            ]
        )
        self._message_columns = messages.columns
        self.arrivals = deduplicate_messages(messages).unionByName(
            rulings, allowMissingColumns=True
        )
        self.rulings = UpsertTable(
            spark,
            f"{output_dir}/rulings",
            rulings.schema,
            ROUND_KEY,
            bucket=MATCH_BUCKET,
        )
        self.messages = UpsertTable(
            spark, f"{output_dir}/messages", schema, ["message_id"], bucket=MATCH_BUCKET
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a micro-batch of `arrivals` and return the messages that are new (`is_new`) or whose label changed.

        Each row includes `label` and `previous_label`. Replaying a batch writes nothing and returns the same rows.
        """
        if not self.messages.has(batch_id):
            self._store(batch_df, batch_id)
        return self.messages.changes(batch_id)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets = [
            bucket
            for (bucket,) in batch_df.selectExpr(MATCH_BUCKET).distinct().collect()
        ]
        new_rulings = batch_df.filter("ruling IS NOT NULL").select(*ROUND_KEY, "ruling")

        def read_rulings(df: DataFrame, version: int) -> DataFrame:
            rounds = df.select(*ROUND_KEY).distinct()
            return self.rulings.read(
                version,
                lambda stored_df: stored_df.join(rounds, list(ROUND_KEY), "semi"),
                buckets,
            )

        def filter_to_updated_rounds(stored_df: DataFrame) -> DataFrame:
            return salted_join(
                stored_df,
                new_rulings.select(*ROUND_KEY).distinct(),
                ROUND_KEY,
                "message_id",
            )

        candidates = read_rulings(new_rulings, batch_id - 1).unionByName(new_rulings)
        self.rulings.write(
            candidates.groupBy(*ROUND_KEY).agg(F.max("ruling").alias("ruling")),
            batch_id,
        )

        new_df = batch_df.filter("ruling IS NULL")
        existing_df = self.messages.read(
            batch_id - 1, filter_to_updated_rounds, buckets
        )
        affected_df = new_df.selectExpr(
            *self._message_columns, "int(NULL) AS previous_label", "true AS is_new"
        ).union(existing_df.selectExpr(*self._message_columns, "label", "false"))
        joined_df = salted_join(
            affected_df,
            read_rulings(batch_df, batch_id),
            ROUND_KEY,
            "message_id",
            "left",
        )
        labelled_df = joined_df.withColumn("label", F.col("ruling.label"))
        self.messages.write(
            labelled_df.filter("is_new OR label IS DISTINCT FROM previous_label"),
            batch_id,
        )
