"""Compare distributed boosting with a reference booster that does an exhaustive split search on dense rows."""

import math
import pickle
from dataclasses import replace
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import RDD, SparkContext

from churnloom.encoding.encoder import FeatureEncoder
from churnloom.encoding.vectors import SparseVectorBatch
from churnloom.models import boosting
from churnloom.models import matrix as row_blocks
from churnloom.models.boosting import (
    compute_candidate_splits,
    fit_boosting,
    fit_boosting_together,
)
from churnloom.models.classifiers import sigmoid
from churnloom.models.growing import BoostingConfig
from churnloom.models.histograms import CELL_BYTES, subsample_rows
from churnloom.models.learners import LEARNERS
from churnloom.models.matrix import RowBlocks, TrainingMatrix
from churnloom.sources.scratch import create_local_dataframe
from tests.builders import SYNTHETIC_SCHEMA, SYNTHETIC_SPEC, generate_synthetic_rows

WEIGHTED_SETTING = BoostingConfig(
    4, 2, 0.3, positive_weight=3, min_child_weight=7, min_gain=2, l2=0.5
)
CAPPED_SETTING = BoostingConfig(3, 4, 0.3, max_leaves=6, min_child_weight=2)
SAMPLED_SETTING = replace(LEARNERS["boosted_trees"].default, trees=12)
LEAF_CAPPED_SETTING = replace(LEARNERS["leaf_capped_trees"].default, trees=6)


@pytest.fixture(scope="module")
def matrix(spark):
    df = create_local_dataframe(
        spark, generate_synthetic_rows(1500, seed=1), SYNTHETIC_SCHEMA
    )
    return TrainingMatrix.build(df, FeatureEncoder.fit(df, SYNTHETIC_SPEC), seed=3)


@pytest.fixture(scope="module")
def local_rows(matrix):
    table = matrix.rows.toArrow()
    vectors = SparseVectorBatch.from_table(table)
    return vectors, table["quit_plan"].to_numpy()


def predict_scores(fitted, vectors):
    return np.hstack([classifier.scores(vectors) for classifier in fitted.classifiers])[
        :, fitted.outputs
    ].T


def reference_tree_values(get_split_masks, gradient, hessian, setting):
    """Grow a tree leaf-wise (highest gain first) and return each row's leaf value."""

    def structure_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + setting.l2)

    leaves = [(np.ones(len(gradient), bool), 1)]
    while len(leaves) < (setting.max_leaves or math.inf):
        splits = [
            (
                structure_score(mask & right)
                + structure_score(mask & ~right)
                - structure_score(mask),
                leaf_idx,
                right,
            )
            for leaf_idx, (mask, node) in enumerate(leaves)
            for right in get_split_masks(node)
            if node < 2**setting.max_depth
            and min(hessian[mask & right].sum(), hessian[mask & ~right].sum())
            >= setting.min_child_weight
        ]
        gain, leaf_idx, right = max(
            splits, key=lambda split: split[0], default=(0, None, None)
        )
        if gain <= setting.min_gain:
            break
        mask, node = leaves.pop(leaf_idx)
        leaves += [(mask & ~right, 2 * node), (mask & right, 2 * node + 1)]
    return sum(
        mask * -gradient[mask].sum() / (hessian[mask].sum() + setting.l2)
        for mask, _ in leaves
    )


def reference_boosting_scores(matrix, setting):
    table = matrix.rows.toArrow()
    width = matrix.encoder.width
    labels = table["quit_plan"].to_numpy()
    row_hashes = table["lot"].to_numpy().view(np.uint64)
    splits = compute_candidate_splits(matrix, 1, setting.bins)
    goes_right = (
        SparseVectorBatch.from_table(table).columns(np.arange(width))[:, splits.slot]
        > splits.threshold
    ).T

    def get_split_masks(node):
        slot_ranks = np.random.default_rng([tree_seed, node]).permutation(width)
        return goes_right[slot_ranks[splits.slot] < setting.slot_share * width]

    weights = np.where(labels == 1, setting.positive_weight, 1)
    margins = np.full(len(labels), math.log(weights @ labels / (labels == 0).sum()))
    for tree_seed in (
        np.random.default_rng(matrix.seed).integers(
            2**64, size=setting.trees, dtype=np.uint64
        )
        | 1
    ):
        probs = sigmoid(margins)
        sample_weights = weights * (
            setting.row_share == 1
            or subsample_rows(row_hashes, tree_seed, setting.row_share)
        )
        gradient = sample_weights * (probs - labels)
        hessian = sample_weights * probs * (1 - probs)
        margins += setting.learning_rate * reference_tree_values(
            get_split_masks, gradient, hessian, setting
        )
    return sigmoid(margins)


def test_default_and_custom_settings_match_reference_booster(matrix, local_rows):
    vectors, _ = local_rows
    variants = [
        replace(CAPPED_SETTING, trees=1),
        replace(CAPPED_SETTING, max_leaves=None),
        replace(WEIGHTED_SETTING, bins=4),
    ]
    settings = [
        SAMPLED_SETTING,
        LEAF_CAPPED_SETTING,
        WEIGHTED_SETTING,
        CAPPED_SETTING,
        *variants,
    ]
    for setting, actual in zip(
        settings, predict_scores(fit_boosting(matrix, settings), vectors)
    ):
        assert actual == pytest.approx(
            reference_boosting_scores(matrix, setting), abs=1e-3
        )


def test_can_split_on_single_row_category(spark):
    rows = [
        (str(n), "M", 0.0, 0.0, 0, f"plan {n}", "x", None, int(n == 7))
        for n in range(600)
    ]
    df = create_local_dataframe(spark, rows, SYNTHETIC_SCHEMA)
    train_matrix = TrainingMatrix.build(
        df, FeatureEncoder.fit(df, SYNTHETIC_SPEC), seed=3
    )
    table = train_matrix.rows.toArrow()
    (scores,) = predict_scores(
        fit_boosting(train_matrix, [LEAF_CAPPED_SETTING]),
        SparseVectorBatch.from_table(table),
    )
    assert np.array_equal(scores > 0.5, table["quit_plan"].to_numpy() == 1)


def test_repartitioning_and_joint_fitting_give_identical_scores(
    matrix, local_rows, monkeypatch
):
    vectors, _ = local_rows
    settings = [replace(SAMPLED_SETTING, trees=3), WEIGHTED_SETTING]
    expected = [
        predict_scores(fit_boosting(matrix, [setting]), vectors)[0]
        for setting in settings
    ]
    monkeypatch.setattr(boosting, "GATHERED_BYTES", 0)
    monkeypatch.setattr(row_blocks, "_RESULTS_PER_REDUCER", 3)
    repartitioned = replace(matrix, rows=matrix.rows.repartition(7))
    _, joint_fit = fit_boosting_together(
        [replace(matrix, seed=8), repartitioned], settings
    )
    assert np.array_equal(predict_scores(joint_fit, vectors), expected)


@pytest.mark.parametrize(
    "settings",
    [
        [SAMPLED_SETTING],
        [CAPPED_SETTING, replace(CAPPED_SETTING, max_leaves=2)],
        [BoostingConfig(3, 1, 0.01)],
    ],
)
def test_speculative_root_splits_save_passes_without_changing_scores(
    matrix, local_rows, monkeypatch, settings
):
    def fit():
        with mock.patch.object(
            RowBlocks, "gather", autospec=True, side_effect=RowBlocks.gather
        ) as gather_spy:
            return (
                predict_scores(fit_boosting(matrix, settings), local_rows[0]),
                gather_spy.call_count,
            )

    actual, passes = fit()
    monkeypatch.setattr(boosting, "GUESSING_ROWS", 0)
    baseline, baseline_passes = fit()
    assert (
        np.array_equal(actual, baseline)
        and passes <= (0.7 if settings == [SAMPLED_SETTING] else 1) * baseline_passes
    )


def test_large_histograms_are_never_collected(matrix, monkeypatch):
    limit = (
        2
        * matrix.rows.rdd.getNumPartitions()
        * CELL_BYTES
        * len(compute_candidate_splits(matrix, 1).slot)
    )
    original_collect, sizes = RDD.collect, []

    def collect_and_record_size(rdd):
        sizes.append(len(pickle.dumps(result := original_collect(rdd))))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    deep_setting = BoostingConfig(1, 7, 0.2)
    fit_boosting(matrix, [deep_setting])
    assert max(sizes) > 3 * limit
    sizes.clear()
    monkeypatch.setattr(boosting, "GATHERED_BYTES", limit)
    fit_boosting(matrix, [deep_setting])
    assert len(sizes) == 7 and max(sizes) < limit


def test_fit_recovers_from_cache_eviction(spark, matrix, local_rows, monkeypatch):
    vectors, _ = local_rows
    expected = predict_scores(fit_boosting(matrix, [SAMPLED_SETTING]), vectors)
    original_gather = RowBlocks.gather
    pass_counter = iter(range(1000))

    def evict_then_gather(blocks, *args):
        if next(pass_counter) in (4, 11):
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet():
                spark.sparkContext._jsc.sc().env().blockManager().removeRdd(rdd_id)
        return original_gather(blocks, *args)

    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    monkeypatch.setattr(boosting, "_STEPS_PER_UPDATE", (2, 2))
    monkeypatch.setattr(RowBlocks, "gather", evict_then_gather)
    assert np.array_equal(
        predict_scores(fit_boosting(matrix, [SAMPLED_SETTING]), vectors), expected
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs().keySet()) <= cached_before


def test_tasks_per_pass_do_not_exceed_cluster_cores(matrix, local_rows, monkeypatch):
    expected = predict_scores(fit_boosting(matrix, [WEIGHTED_SETTING]), local_rows[0])
    monkeypatch.setattr(row_blocks, "MAX_PARTITION_ROWS", 300)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    repartitioned = replace(matrix, rows=matrix.rows.repartition(5))
    with mock.patch.object(
        RowBlocks, "gather", autospec=True, side_effect=RowBlocks.gather
    ) as gather_spy:
        _, fitted = fit_boosting_together(
            [repartitioned, repartitioned], [WEIGHTED_SETTING]
        )
    assert gather_spy.call_args.args[0].tasks == [2, 2]
    assert np.array_equal(predict_scores(fitted, local_rows[0]), expected)


def test_tasks_return_histograms_only_for_sampled_slots(matrix, monkeypatch):
    original_gather, totals = RowBlocks.gather, []

    def gather_and_record(blocks, map_fn, merge_fn, finalize):
        return original_gather(
            blocks,
            map_fn,
            merge_fn,
            lambda key, total: totals.append(total) or finalize(key, total),
        )

    monkeypatch.setattr(RowBlocks, "gather", gather_and_record)
    monkeypatch.setattr(boosting, "GUESSING_ROWS", 0)
    fit_boosting(matrix, [replace(SAMPLED_SETTING, trees=1, max_depth=1)])
    slots = compute_candidate_splits(matrix, SAMPLED_SETTING.fewest_leaf_rows).slot
    split_indices = totals[0][:, 0] % (len(slots) + 1)
    assert (
        0
        < len(set(slots[split_indices[:-1]]))
        <= math.ceil(SAMPLED_SETTING.slot_share * matrix.encoder.width)
    )


def test_fit_retains_only_latest_checkpoint(matrix, monkeypatch):
    monkeypatch.setattr(boosting, "_STEPS_PER_UPDATE", (1, 1))
    monkeypatch.setattr(row_blocks, "_UPDATES_PER_CHECKPOINT", 1)
    with mock.patch.object(
        RDD, "checkpoint", autospec=True, side_effect=RDD.checkpoint
    ) as checkpoint_spy:
        fit_boosting(matrix, [WEIGHTED_SETTING])
    *older, latest = (
        Path(urlparse(call.args[0].getCheckpointFile()).path)
        for call in checkpoint_spy.call_args_list
    )
    assert latest.exists() and older and not any(path.exists() for path in older)


def test_total_bytes_collected_per_fit_are_bounded(matrix, local_rows, monkeypatch):
    original_collect, sizes = RDD.collect, []

    def collect_and_record_size(rdd):
        sizes.append(len(pickle.dumps(result := original_collect(rdd))))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    setting = replace(WEIGHTED_SETTING, trees=8)
    expected = predict_scores(fit_boosting(matrix, [setting]), local_rows[0])
    limit = sum(sizes) // 4
    sizes.clear()
    monkeypatch.setattr(boosting, "GATHERED_BYTES_PER_FIT", limit)
    assert np.array_equal(
        predict_scores(fit_boosting(matrix, [setting]), local_rows[0]), expected
    )
    assert sum(sizes) < limit + 500 * len(sizes)


def test_long_fit_compresses_collected_sums_losslessly(matrix):
    rng = np.random.default_rng(2)
    cells = np.arange(30_000)
    histogram = np.column_stack(
        [cells, rng.integers(1 << 20, size=len(cells)), rng.integers(-9999, cells)]
    )

    def emit_histograms(*_):
        return [("full", histogram), ("empty", histogram[:0])]

    with RowBlocks([(matrix, lambda *_: {})]) as blocks:
        blocks.gather(emit_histograms, sum)
        uncompressed_bytes = blocks.gathered_bytes
        totals = blocks.gather(emit_histograms, sum)
    assert np.array_equal(totals["full"], histogram * blocks.tasks[0]) and totals[
        "empty"
    ].shape == (0, 3)
    assert blocks.gathered_bytes - uncompressed_bytes < uncompressed_bytes / 3


def test_block_size_is_independent_of_arrow_batch_size(matrix, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})
    coalesced = replace(matrix, rows=matrix.rows.coalesce(1))

    def collect_hashes_by_block(*block_rows):
        with RowBlocks(
            [(coalesced, lambda vectors, labels, row_hashes: {"lots": row_hashes})],
            *block_rows,
        ) as blocks:
            return list(
                blocks.gather(
                    lambda _, block: [(block["lots"][0], block["lots"])], sum
                ).values()
            )

    (all_hashes,) = collect_hashes_by_block()
    block_hashes = collect_hashes_by_block(400)
    assert list(map(len, block_hashes)) == [400, 400, 400, 300]
    assert (
        np.concatenate(block_hashes).tolist()
        == all_hashes.tolist()
        == coalesced.rows.toArrow()["lot"].to_pylist()
    )


def test_blocks_are_cached_deserialized(matrix, monkeypatch):
    monkeypatch.setattr(boosting, "_STEPS_PER_UPDATE", (1, 1))
    with mock.patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as persist_spy:
        fit_boosting(matrix, [replace(WEIGHTED_SETTING, trees=1)])
    storage_levels = [call.args[1] for call in persist_spy.call_args_list]
    assert len(storage_levels) == 2 and all(
        level.deserialized and level.useDisk for level in storage_levels
    )


def test_trees_respect_max_leaves(matrix):
    (trees,) = fit_boosting(
        matrix, [BoostingConfig(8, 6, 0.2, max_leaves=10)]
    ).classifiers
    assert np.add.reduceat(trees.slot < 0, trees.roots).tolist() == [10] * 8


def test_each_tree_subsamples_rows_independently():
    row_hashes, tree_seeds = (
        np.random.default_rng(n).integers(2**64, size=n, dtype=np.uint64)
        for n in (20_000, 2)
    )
    first, second = subsample_rows(
        row_hashes, (tree_seeds | np.uint64(1))[:, None], 0.5
    )
    assert (first.mean(), second.mean(), (first & second).mean()) == pytest.approx(
        (0.5, 0.5, 0.25), abs=0.02
    )


@pytest.mark.parametrize(
    "change",
    [
        {"trees": 0},
        {"max_depth": 13},
        {"row_share": 0},
        {"min_child_weight": 0},
        {"bins": 1},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(SAMPLED_SETTING, **change)
