"""Exact-size random splits that avoid shuffling the rows.

Each row gets a random key by hashing the seed with its unique integer ID. A few histograms of the keys locate the
cutoff for each split, so assigning a row only takes a comparison with a constant.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import named
from neurotab.functions.draws import DEFAULT_SEED, seeded_hash
from neurotab.operators.joins import salted_join
from neurotab.operators.ordering import with_random_position
from neurotab.session import materialize
from neurotab.sources.tables import collect_small

SPLIT_COLUMN = "split_name"
FIRST_BITS = 10
REFINING_BITS = 16
MAX_BROADCAST_GROUPS = 500_000


@dataclass(frozen=True)
class Split:
    """Rows tagged with `split_name`, the size of each split, and the sorted `classes` if the split is stratified."""

    rows: DataFrame
    sizes: Mapping[str, int]
    classes: tuple = ()

    def part(self, name: str) -> DataFrame:
        """Return the rows in the named split."""
        return self.rows.filter(F.col(SPLIT_COLUMN) == name)


def split_exact(
    rows: DataFrame,
    row_id: str,
    train: float = 0.8,
    validation: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Split by the `train` and `validation` fractions, rounding sizes down. The remaining rows form the test set."""
    if min(train, validation) < 0 or train + validation > 1:
        raise ValueError("The shares must not be negative or add up to more than 1.")
    selector = _RandomKeySelector(
        rows, seeded_hash(seed, "split", named(row_id)), F.lit(0)
    )
    n_rows = sum(selector.counts.values())
    n_train = int(n_rows * train)
    n_validation = int(n_rows * validation)
    is_train, is_not_test = selector.among_first(
        [(0, n_train), (0, n_train + n_validation)]
    )
    split_name = (
        F.when(is_train, "train").when(is_not_test, "validation").otherwise("test")
    )
    sizes = {
        "train": n_train,
        "validation": n_validation,
        "test": n_rows - n_train - n_validation,
    }
    return Split(rows.withColumn(SPLIT_COLUMN, split_name), sizes)


def split_stratified(
    rows: DataFrame,
    row_id: str,
    label: str,
    test: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Hold out the `test` fraction, rounded up and stratified by `label`; `label_test_rows` is each class's quota."""
    if not 0 <= test <= 1:
        raise ValueError("The test share must lie between 0 and 1.")
    selector = _RandomKeySelector(
        rows, seeded_hash(seed, "holdout", named(row_id)), named(label)
    )
    n_rows = sum(selector.counts.values())
    n_test = math.ceil(n_rows * test)
    quotas = largest_remainder(selector.counts, n_test)
    test_conditions = selector.among_first(list(quotas.items()))
    split_name = F.coalesce(
        *(F.when(condition, "test") for condition in test_conditions), F.lit("train")
    )
    quota = F.coalesce(
        *(F.when(named(label).eqNullSafe(key), size) for key, size in quotas.items()),
        F.lit(0),
    )
    split_df = rows.withColumns(
        {SPLIT_COLUMN: split_name, "label_test_rows": quota.cast("long")}
    )
    return Split(
        split_df,
        {"train": n_rows - n_test, "test": n_test},
        tuple(sorted(quotas.keys() - {None})),
    )


def assign_group_folds(
    rows: DataFrame, row_id: str, group: str, folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `fold` column, keeping each group in a single fold. Group counts per fold differ by at most one.

    Null is treated as its own group. Rows are shuffled, in a salted join, only if the groups are too many to broadcast.
    """
    if folds < 2:
        raise ValueError("There must be at least two folds.")
    keyed_df = rows.withColumn("_group", F.struct(named(group)))
    folds_df = with_random_position(
        keyed_df.select("_group").distinct(),
        seeded_hash(seed, "folds", F.col("_group")),
    )
    folds_df = materialize(
        folds_df.selectExpr("_group", f"int(row_pos % {folds}) AS fold"), "group-folds"
    )
    if folds_df.count() <= MAX_BROADCAST_GROUPS:
        return keyed_df.join(F.broadcast(folds_df), "_group").drop("_group")
    return salted_join(keyed_df, folds_df, ["_group"], row_id).drop("_group")


def largest_remainder(
    counts: Mapping[Hashable, int], sample_size: int
) -> dict[Hashable, int]:
    """Allocate `sample_size` in proportion to `counts` by the largest remainder method, breaking ties by lowest key."""
    total = sum(counts.values())
    quotas = {key: count * sample_size // total for key, count in counts.items()}
    by_remainder = sorted(
        counts, key=lambda key: (-(counts[key] * sample_size % total), key is None, key)
    )
    for key in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[key] += 1
    return quotas


class _RandomKeySelector:
    """Finds per-class order statistics of distinct, uniform 64-bit keys by radix selection, high bits first."""

    def __init__(self, rows: DataFrame, random_key: Column, group: Column):
        self._ticket, self._group = random_key, group
        self._rows = rows
        self._coarse = self._histograms(rows, 64 - FIRST_BITS)
        self.counts = {
            key: sum(histogram.values()) for key, histogram in self._coarse.items()
        }

    def among_first(self, quotas: list[tuple[Hashable, int]]) -> list[Column]:
        """For each (class, count) pair, return a predicate matching the `count` lowest random keys in that class."""
        conditions = [F.lit(False)] * len(quotas)
        shift = 64 - FIRST_BITS
        pending = {
            i: (self._coarse[key], count)
            for i, (key, count) in enumerate(quotas)
            if count
        }
        while pending:
            partial_bins = {}
            for i, (histogram, count) in pending.items():
                prefix, rank = _find_histogram_bin(histogram, count)
                if rank == histogram[prefix]:
                    key_prefix = F.shiftright(self._ticket, shift)
                    conditions[i] = self._group.eqNullSafe(quotas[i][0]) & (
                        key_prefix <= prefix
                    )
                else:
                    partial_bins[i] = (prefix, rank, histogram[prefix])
            if not partial_bins:
                break
            if shift == 0:
                raise ValueError("An exact split needs row ids that are unique.")
            can_collect_all = (
                sum(size for _, _, size in partial_bins.values()) <= 1 << REFINING_BITS
            )
            bits = (
                shift
                if can_collect_all
                else min(shift, max(4, REFINING_BITS - len(partial_bins).bit_length()))
            )
            key_prefix = F.shiftright(self._ticket, shift)
            filters = (
                self._group.eqNullSafe(quotas[i][0]) & (key_prefix == b[0])
                for i, b in partial_bins.items()
            )
            shift -= bits
            refined = self._histograms(
                self._rows.filter(F.array_contains(F.array(*filters), True)), shift
            )
            pending = {
                i: (
                    {
                        key: size
                        for key, size in refined[quotas[i][0]].items()
                        if key >> bits == prefix
                    },
                    rank,
                )
                for i, (prefix, rank, _) in partial_bins.items()
            }
        return conditions

    def _histograms(
        self, rows: DataFrame, shift: int
    ) -> dict[Hashable, dict[int, int]]:
        counts_df = rows.groupBy(
            self._group.alias("class"),
            F.shiftright(self._ticket, shift).alias("prefix"),
        ).count()
        histograms = defaultdict(dict)
        for key, prefix, size in collect_small(
            counts_df, "ticket ranges; the label has too many classes"
        ):
            histograms[key][prefix] = size
        return histograms


def _find_histogram_bin(histogram: Mapping[int, int], count: int) -> tuple[int, int]:
    """Return the bin containing the `count`-th smallest key, and that key's one-based rank within the bin."""
    for prefix in sorted(histogram):
        if count <= histogram[prefix]:
            return prefix, count
        count -= histogram[prefix]
    raise ValueError("The rows changed while they were being split.")
