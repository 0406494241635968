from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, lit, reverse

from fathomark import session
from fathomark.jobs import regression as jobs
from fathomark.operators import curves, scoring, training
from fathomark.operators.blocks import CachedBlocks
from fathomark.operators.network import Network, initialize_network
from fathomark.operators.training import Recipe
from fathomark.plans import ingest_sql, regression
from fathomark.plans.inputs import load_stored_network
from fathomark.sources import files, models
from fathomark.sources.tables import read_table
from fathomark.sources.workspace import literal_table
from tests.support import to_sorted_rows, run_sql, table

SMALL_RECIPE = Recipe(hidden=(16, 16), epochs=6, batch_size=20)


def make_nonlinear_samples(n_samples: int) -> list[tuple]:
    features = np.random.default_rng(1).uniform(-1, 1, (n_samples, 3)).tolist()
    return [
        (2 * i, [a, b, c], [abs(a), a * b, c - a, b])
        for i, (a, b, c) in enumerate(features)
    ]


def load_complete_samples(spark, data_dir) -> tuple[np.ndarray, np.ndarray]:
    samples = read_table(spark, data_dir, "training_samples").where(
        scoring.is_complete(3, 4)
    )
    _, features, targets = zip(*sorted(samples.collect()))
    return np.array(features), np.array(targets)


def numeric_gradient(network: Network, features, targets) -> np.ndarray:
    def error(delta):
        return Network(network.sizes, network.parameters + delta).error(
            features, targets
        )

    return (
        np.array([error(h) - error(-h) for h in 1e-6 * np.eye(len(network.parameters))])
        / 2e-6
    )


@pytest.fixture
def tasks_per_pass(monkeypatch, set_conf) -> list[int]:
    """Record how many tasks return results in each pass, with ample shuffle partitions."""
    task_counts, original_fold = [], CachedBlocks.fold

    def counting_fold(blocks, *args):
        task_counts.append(blocks.n_partitions)
        return original_fold(blocks, *args)

    set_conf(session.SHUFFLE_PARTITIONS, 200)
    monkeypatch.setattr(CachedBlocks, "fold", counting_fold)
    return task_counts


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    network = initialize_network((3, 5, 4, 2), seed=3)
    network.parameters[:] += rng.normal(0, 0.1, len(network.parameters))
    features = rng.normal(size=(600, 3))
    targets = rng.normal(size=(600, 2))
    error, gradient = network.error_and_gradient(features, targets)
    assert error == pytest.approx(network.error(features, targets))
    np.testing.assert_allclose(
        gradient, numeric_gradient(network, features, targets), atol=1e-5
    )


def test_mean_absolute_error_averages_over_all_outputs(spark):
    rows = [([1.0, 2.0], [2.0, 2.0]), ([3.0, 4.0], [3.0, 1.0])]
    pairs = literal_table(spark, rows, "actual array<double>, predicted array<double>")
    assert to_sorted_rows(
        scoring.mean_absolute_error(pairs, "actual", "predicted")
    ) == [(2, 1.0)]


@pytest.mark.parametrize(
    "name, query",
    [("small", regression.fine_tune_network), ("medium", regression.training_history)],
)
def test_fine_tune_matches_reference_adam_and_saves_network(
    spark, odd_dir, tmp_path, name, query
):
    initial_network = load_stored_network(spark, odd_dir, name)
    samples = read_table(spark, odd_dir, "training_samples").repartition(3)
    history = to_sorted_rows(jobs.fine_tune(samples, initial_network, str(tmp_path)))

    features, targets = load_complete_samples(spark, odd_dir)
    n_train = len(features) * 4 // 5
    network = initial_network
    moment1 = 0
    moment2 = 0
    for step, *errors, meets_threshold in history:
        abs_errors = np.abs(network.predict(features) - targets)
        assert errors == pytest.approx(
            [abs_errors[:n_train].mean(), abs_errors[n_train:].mean()], abs=1e-10
        )
        assert meets_threshold == (errors[1] <= 0.1)
        last_network = network
        gradient = network.error_and_gradient(features[:n_train], targets[:n_train])[
            1
        ] / (4 * n_train)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        gradient_rms = np.sqrt(moment2 / (1 - 0.999 ** (step + 1)))
        update = moment1 / (1 - 0.9 ** (step + 1)) / (gradient_rms + 1e-7)
        network = Network(network.sizes, network.parameters - 0.001 * update)
    assert len(history) == 21
    query_history = np.array(to_sorted_rows(query(spark, odd_dir)))
    np.testing.assert_allclose(
        query_history, np.array(history)[:, : query_history.shape[1]]
    )
    saved_network = models.load_network(
        spark.read.parquet(str(tmp_path / "network")), "fine_tuned"
    )
    np.testing.assert_allclose(saved_network.parameters, last_network.parameters)


def test_deep_network_beats_median_baseline_on_holdout(spark, data_dir):
    _, targets = load_complete_samples(spark, data_dir)
    n_train = len(targets) * 4 // 5
    scored = regression.fit_mlp(spark, data_dir).orderBy("row_id").toPandas()
    assert list(scored.split) == ["train"] * n_train + ["validation"] * (
        len(targets) - n_train
    )
    val_mae = np.abs(scored[["p1", "p2", "p3", "p4"]].to_numpy() - targets)[
        n_train:
    ].mean()
    assert (
        val_mae
        < 0.6 * np.abs(np.median(targets[:n_train], axis=0) - targets[n_train:]).mean()
    )


def test_training_on_ingested_files_beats_median_baseline_on_holdout(spark, data_dir):
    samples = run_sql(
        data_dir, f"{ingest_sql.PAIRED_SAMPLES} ORDER BY row_id"
    ).to_pylist()
    valid_rows = [
        row for row in samples if (len(row["features"]), len(row["targets"])) == (3, 4)
    ]
    targets = np.array([row["targets"] for row in valid_rows])
    n_train = len(valid_rows) * 4 // 5
    last = max(regression.train_and_evaluate(spark, data_dir).collect())
    assert (last.epoch_no, last.n_train, last.n_validation) == (
        100,
        n_train,
        len(valid_rows) - n_train,
    )
    assert (
        last.val_mae
        < 0.6 * np.abs(np.median(targets[:n_train], axis=0) - targets[n_train:]).mean()
    )


def test_model_averaging_over_many_shards_beats_median_baseline(spark):
    rows = make_nonlinear_samples(600)
    samples = scoring.with_split(table(spark, "training_samples", rows))
    config = Recipe(hidden=(32, 32), epochs=25, batch_size=8, shard_batches=6)
    fit = training.fit_mlp(samples, config)
    targets = np.array([row[2] for row in rows])
    assert (fit.n_train, fit.n_validation, len(fit.errors)) == (480, 120, 25)
    assert (
        fit.errors[-1][1]
        < 0.6 * np.abs(np.median(targets[:480], axis=0) - targets[480:]).mean()
    )
    abs_errors = np.abs(
        fit.network.predict(np.array([row[1] for row in rows])) - targets
    )
    assert fit.errors[-1] == pytest.approx(
        (abs_errors[:480].mean(), abs_errors[480:].mean()), rel=1e-5
    )


def test_weights_are_independent_of_partitioning_row_limits_and_validation_rows(
    spark, set_conf
):
    samples = scoring.with_split(
        table(spark, "training_samples", make_nonlinear_samples(500))
    )
    validation = samples.where("split != 'train'").withColumn("targets", lit([9.0] * 4))
    validation = validation.withColumn("row_id", explode(array(-col("row_id"), lit(1))))
    corrupted = samples.where("split = 'train'").union(validation)
    config = SMALL_RECIPE._replace(epochs=3)
    expected = training.fit_mlp(samples, config).network.parameters
    for n_partitions, task_rows, df in (
        (1, 60, samples),
        (4, 60, corrupted),
        (64, 999, corrupted),
    ):
        set_conf(session.SHUFFLE_PARTITIONS, n_partitions)
        set_conf(session.TASK_ROWS, task_rows)
        network = training.fit_mlp(df, config).network
        np.testing.assert_allclose(network.parameters, expected, rtol=1e-6)


def test_tasks_per_epoch_do_not_grow_with_shard_count(spark, tasks_per_pass):
    n_cores = spark.sparkContext.defaultParallelism
    config = SMALL_RECIPE._replace(epochs=1, batch_size=1)
    samples = scoring.with_split(
        table(spark, "training_samples", make_nonlinear_samples(15 * n_cores))
    )
    fit = training.fit_mlp(samples, config)
    assert (fit.n_train, fit.n_validation) == (
        3 * n_cores * config.shard_rows,
        3 * n_cores,
    )
    assert n_cores <= max(tasks_per_pass) <= 2 * n_cores


def test_task_count_is_bounded_when_training_on_large_files(
    spark, tmp_path, tasks_per_pass
):
    n_cores = spark.sparkContext.defaultParallelism
    for name, col_index, header in (("x.csv", 1, "t,x,y"), ("y.csv", 2, "a,b,c,d")):
        lines = [
            ",".join(map(repr, row[col_index]))
            for row in make_nonlinear_samples(15 * n_cores)
        ]
        (tmp_path / name).write_text("\n".join([header, *lines]))
    paths = [str(tmp_path / name) for name in ("x.csv", "y.csv", "out")]
    last = jobs.train_and_evaluate(
        spark, *paths, SMALL_RECIPE._replace(epochs=1, batch_size=1)
    ).first()
    assert (last.n_train, last.n_validation) == (12 * n_cores, 3 * n_cores)
    assert n_cores <= max(tasks_per_pass) <= 2 * n_cores


@pytest.mark.parametrize(("n_slots", "n_shards"), [(36, 40), (200, 17)])
def test_avoids_model_shuffle_with_many_task_slots_and_few_shards(
    spark, monkeypatch, tasks_per_pass, n_slots, n_shards
):
    samples = scoring.with_split(
        table(spark, "training_samples", make_nonlinear_samples(5 * n_shards))
    )

    def run_first_epoch(slots: int) -> training.TrainingCheckpoint:
        monkeypatch.setattr(session, "task_slots", lambda _: slots)
        on_epoch = mock.Mock(side_effect=InterruptedError)
        with pytest.raises(InterruptedError):
            training.fit_networks(
                [training.TrainingRun(samples, Recipe(batch_size=1), None, on_epoch)]
            )
        return on_epoch.call_args.args[0]

    checkpoint = run_first_epoch(n_slots)
    baseline_checkpoint = run_first_epoch(4)
    # Aggregating results from more than 32 tasks would require a shuffle.
    assert tasks_per_pass == [32, 8]
    assert checkpoint.n_steps == pytest.approx(4)
    np.testing.assert_allclose(checkpoint.state, baseline_checkpoint.state, rtol=1e-6)


def test_max_tasks_scales_with_sample_count_up_to_cluster_capacity(spark, monkeypatch):
    monkeypatch.setattr(session, "task_slots", lambda _: 1000)
    samples = table(spark, "training_samples", [])
    counts = [
        training._max_tasks(samples, n * 10**6, Recipe()) for n in (1, 10, 45, 90, 900)
    ]
    assert counts == [32, 32, 100, 200, 1000]


def test_fit_networks_shares_tasks_and_matches_standalone_training(
    spark, tasks_per_pass
):
    samples = scoring.with_split(
        table(spark, "training_samples", make_nonlinear_samples(40))
    )
    configs = [
        SMALL_RECIPE._replace(epochs=1, batch_size=1, seed=seed) for seed in range(3)
    ]
    fits = training.fit_networks(
        [training.TrainingRun(samples, config) for config in configs]
    )
    # Aggregating results from more than 32 tasks would require a shuffle.
    assert max(tasks_per_pass) <= max(32, spark.sparkContext.defaultParallelism)
    for fit, config in zip(fits, configs):
        expected = training.fit_mlp(samples, config)
        assert (fit.n_train, fit.n_validation) == (32, 8)
        np.testing.assert_allclose(
            fit.network.parameters, expected.network.parameters, rtol=1e-6
        )
        np.testing.assert_allclose(fit.errors, expected.errors)


def test_only_last_shard_has_partial_batch(spark):
    samples = table(spark, "training_samples", make_nonlinear_samples(190))
    samples = samples.withColumn("split", lit("train"))
    checkpoints = []
    training.fit_networks(
        [
            training.TrainingRun(
                samples, SMALL_RECIPE._replace(epochs=1), None, checkpoints.append
            )
        ]
    )
    # Two shards take four steps on 80 samples each, and one takes two steps on 30.
    assert [checkpoint.n_steps for checkpoint in checkpoints] == pytest.approx(
        [(4 * 160 + 2 * 30) / 190]
    )


@pytest.mark.parametrize(
    "features, targets", [([1.0] * 3, [1e39] * 4), ([1e39] * 3, [1.0] * 4)]
)
def test_errors_are_finite_for_values_outside_float32_range(spark, features, targets):
    rows = [
        (-1, features, targets),
        *make_nonlinear_samples(30),
        (999, features, targets),
    ]
    fit = training.fit_mlp(
        scoring.with_split(table(spark, "training_samples", rows)), SMALL_RECIPE
    )
    assert np.isfinite(fit.errors).all() and np.min(fit.errors) > 1e30


def test_run_resumed_from_checkpoint_matches_uninterrupted_run(spark, tmp_path):
    samples = table(
        spark, "training_samples", [*make_nonlinear_samples(100), (1, None, [1.0])]
    )
    baseline_dir = str(tmp_path / "straight")
    resumed_dir = str(tmp_path / "resumed")
    expected = to_sorted_rows(jobs.fit_and_score(samples, baseline_dir, SMALL_RECIPE))

    def fail_fourth_checkpoint(spark, path, content, publish=files.publish_bytes):
        if path.endswith("4.npz"):
            raise OSError("stopped")
        publish(spark, path, content)

    with mock.patch.object(
        files, "publish_bytes", fail_fourth_checkpoint
    ), pytest.raises(OSError):
        jobs.fit_and_score(samples, resumed_dir, SMALL_RECIPE)
    with mock.patch.object(
        files, "publish_bytes", wraps=files.publish_bytes
    ) as publish_spy:
        assert (
            to_sorted_rows(jobs.fit_and_score(samples, resumed_dir, SMALL_RECIPE))
            == expected
        )
    assert publish_spy.call_count == 3
    histories = [
        to_sorted_rows(spark.read.parquet(f"{run_dir}/history"))
        for run_dir in (baseline_dir, resumed_dir)
    ]
    assert histories[0] == histories[1] and len(histories[0]) == SMALL_RECIPE.epochs
    assert to_sorted_rows(spark.read.parquet(f"{resumed_dir}/left_out")) == [
        (1, None, [1.0])
    ]
    with pytest.raises(ValueError, match="different training run"):
        jobs.fit_and_score(samples, resumed_dir, SMALL_RECIPE._replace(seed=2))
    with pytest.raises(ValueError, match="different training run"):
        jobs.fit_and_score(
            samples.withColumn("targets", reverse("targets")), resumed_dir, SMALL_RECIPE
        )


def test_rejects_oversized_network_before_training(spark, tmp_path):
    samples = table(spark, "training_samples", make_nonlinear_samples(5))
    with pytest.raises(ValueError, match="units at most"):
        jobs.fit_and_score(samples, str(tmp_path), Recipe(hidden=(models.MAX_UNITS,)))
    assert not list(tmp_path.iterdir())


def test_training_from_csv_pair_produces_consistent_learning_curves(spark, tmp_path):
    rows = make_nonlinear_samples(50)
    for name, col_index, header in (("x.csv", 1, "t,x,y"), ("y.csv", 2, "a,b,c,d")):
        lines = [header, *(",".join(map(repr, row[col_index])) for row in rows)]
        (tmp_path / name).write_text("\n".join(lines))
    paths = [str(tmp_path / name) for name in ("x.csv", "y.csv", "out")]
    result = jobs.train_and_evaluate(
        spark, *paths, SMALL_RECIPE._replace(epochs=51, batch_size=40)
    )
    result = result.orderBy("epoch_no").toPandas()

    last = result.iloc[-1]
    assert (last.epoch_no, last.n_train, last.n_validation) == (51, 40, 10)
    assert last.final_mae == pytest.approx(0.8 * last.train_mae + 0.2 * last.val_mae)
    for metric in ("train_mae", "val_mae"):
        cubic = np.polynomial.Polynomial.fit(result.epoch_no, result[metric], 3)
        np.testing.assert_allclose(result[f"smooth_{metric}"], cubic(result.epoch_no))

    (tmp_path / "x.csv").write_text((tmp_path / "x.csv").read_text().replace("1", "2"))
    with pytest.raises(ValueError, match="different training run"):
        jobs.train_and_evaluate(
            spark, *paths, SMALL_RECIPE._replace(epochs=51, batch_size=40)
        )


def test_saves_one_network_per_layout(spark, tmp_path):
    file_shapes = {"a": (2, 1, 6), "b": (1, 3, 5), "c": (2, 1, 4), "lone": (4, 4, 1)}
    for dir_index, input_dir in enumerate([tmp_path / "x", tmp_path / "y"]):
        input_dir.mkdir()
        for name, (*widths, n_rows) in file_shapes.items():
            lines = [
                ",".join([field] * widths[dir_index])
                for field in "h123456"[: n_rows + 1]
            ]
            (input_dir / name).write_text("\n".join(lines))
    paths = [str(tmp_path / name) for name in ("x", "y", "out")]
    scored = sorted(jobs.train_per_shape(spark, *paths, SMALL_RECIPE).collect())

    holdout_keys = [row[:2] for row in scored if row.split == "validation"]
    assert (
        holdout_keys == [("b", 5), ("c", 3), ("c", 4), ("lone", 1)]
        and len(scored) == 16
    )
    assert scored[-1].predictions is None
    for name, rows in (("layout_2x1", scored[:6]), ("layout_1x3", scored[6:11])):
        saved_network = models.load_network(
            spark.read.parquet(f"{paths[2]}/{name}/network"), name
        )
        features = np.array([[row.row_no] * row.x_width for row in rows], float)
        np.testing.assert_allclose(
            [row.predictions for row in rows], saved_network.predict(features)
        )
        assert (
            spark.read.parquet(f"{paths[2]}/{name}/history").count()
            == SMALL_RECIPE.epochs
        )


def test_network_for_each_layout_beats_median_baseline(spark, larger_data_dir):
    scored = regression.train_any_width(spark, larger_data_dir).toArrow().to_pandas()
    samples = run_sql(larger_data_dir, ingest_sql.PAIRED_SAMPLES).to_pandas()
    layouts = (
        scored.merge(samples).sort_values("row_id").groupby(["x_width", "y_width"])
    )
    assert len(scored) == len(samples) == layouts.size().sum() and layouts.ngroups > 1
    for _, group in layouts:
        n_train = len(group) * 4 // 5
        targets = np.stack(group.targets)
        assert list(group.split) == ["train"] * n_train + ["validation"] * (
            len(group) - n_train
        )
        model_errors = np.abs(np.stack(group.predictions) - targets)
        baseline_errors = np.abs(np.median(targets[:n_train], axis=0) - targets)
        assert (
            n_train < 20
            or model_errors[:n_train].mean() < 0.6 * baseline_errors[:n_train].mean()
        )
        assert (
            n_train < 100
            or model_errors[n_train:].mean() < 0.6 * baseline_errors[n_train:].mean()
        )


def test_approx_error_quantiles_are_within_tolerance(spark, larger_data_dir):
    features, targets = load_complete_samples(spark, larger_data_dir)
    errors = np.abs(
        load_stored_network(spark, larger_data_dir, "deep").predict(features) - targets
    )
    actual = to_sorted_rows(regression.approx_error_quantiles(spark, larger_data_dir))
    for output_errors, (_, n_samples, *estimates) in zip(errors.T, actual, strict=True):
        assert n_samples == len(output_errors)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert np.mean(output_errors < estimate - 1e-9) <= quantile + 0.002
            assert np.mean(output_errors > estimate + 1e-9) <= 1 - quantile + 0.002


def test_savgol_smooth_has_no_partition_boundary_artifacts(spark, any_limits):
    rng = np.random.default_rng(4)
    series = {n: rng.normal(size=n) for n in (4, 5, 99, 100, 101, 104, 333)}
    rows = [
        (n, 3 * step, value) for n in series for step, value in enumerate(series[n])
    ]
    df = literal_table(spark, [*rows, (5, 1, None)], "n int, step int, value double")
    actual = curves.savgol_smooth(
        df, ["n"], "step", "value", window=5, degree=2
    ).toPandas()
    for n, values in series.items():
        expected = np.full(n, np.nan)
        for i in range(n if n >= 5 else 0):
            window = np.arange(5) + min(max(i - 2, 0), n - 5)
            expected[i] = np.polynomial.Polynomial.fit(window, values[window], 2)(i)
        np.testing.assert_allclose(
            actual[actual.n == n].sort_values("step").smooth_value, expected
        )
