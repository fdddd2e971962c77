"""Validate fitted factors against held-out ratings and direct reference solutions."""

import hashlib
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from shelfrank.operators import lookups
from shelfrank.operators.rating_model import RatingModel
from shelfrank.plans import (
    evaluation_sql,
    ranking,
    ranking_sql,
    ratings_sql,
    training,
    training_sql,
)
from shelfrank.plans import expressions_sql as sql
from shelfrank.session import MAX_BLOCK_ROWS_KEY
from shelfrank.settings import AlsSettings
from shelfrank.sources.model_store import import_mllib_model, load_model, save_model
from shelfrank.sources.workspace import Inputs, Workspace
from tests.support import (
    Interrupted,
    assert_same_rows,
    index_by_key,
    interrupt_at_marker,
    collect_rows,
    run_sql,
    load_factors,
    session_settings,
    read_parquet_rows,
    query_vectors_by_key,
    write_tables,
)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))


def get_baseline_rmse(data_dir: str) -> float:
    baselines = index_by_key(
        run_sql(evaluation_sql.BASELINE_ERRORS, data_dir), "baseline"
    )
    return baselines["global_mean"]["rmse"]


def test_trained_model_outperforms_mean_baseline_on_held_out_ratings(
    spark, shop, tmp_path
):
    result = collect_rows(training.train_als(spark, shop, str(tmp_path)))

    user_factors, item_factors = load_factors(tmp_path / "model")
    split_ratings = collect_rows(run_sql(ratings_sql.SPLIT_RATINGS, shop))
    assert user_factors.keys() == {
        row["user_id"] for row in split_ratings if row["split"] == "train"
    }
    assert item_factors.keys() == {
        row["parent_asin"] for row in split_ratings if row["split"] == "train"
    }
    expected = [
        {
            **row,
            "prediction": float(
                user_factors[row["user_id"]] @ item_factors[row["parent_asin"]]
            ),
        }
        for row in split_ratings
        if row.pop("split") == "test"
        and row["user_id"] in user_factors
        and row["parent_asin"] in item_factors
    ]
    test_rmse = rmse(row["prediction"] - row["rating"] for row in expected)
    assert_same_rows(result, [{**row, "rmse": test_rmse} for row in expected])
    assert test_rmse < 0.9 * get_baseline_rmse(shop)
    metrics = {"test_rows": len(result), "rmse": test_rmse}
    assert_same_rows(read_parquet_rows(tmp_path / "model_metrics"), [metrics])

    sampled_users = (
        index_by_key(run_sql(ratings_sql.SAMPLED_USERS, shop), "user_id").keys()
        & user_factors.keys()
    )
    recommendations = read_parquet_rows(tmp_path / "sample_recommendations")
    assert Counter(row["user_id"] for row in recommendations) == dict.fromkeys(
        sampled_users, 10
    )


def test_predictions_do_not_depend_on_block_size(spark, shop):
    with session_settings(spark, {MAX_BLOCK_ROWS_KEY: 200}):
        small_block_result = collect_rows(training.train_als(spark, shop))
    assert_same_rows(small_block_result, collect_rows(training.train_als(spark, shop)))


def test_train_from_encoded_preserves_64_bit_and_non_contiguous_indexes(
    spark, shop, tmp_path
):
    encoded = collect_rows(run_sql(ratings_sql.ENCODED_RATINGS, shop))
    for row in encoded:
        row["user_idx"], row["item_idx"] = (
            2**40 - 7 * row["user_idx"],
            3 * row["item_idx"],
        )
    lookup_tables = {
        f"{kind.name}_lookup": list({row[kind.id]: row for row in encoded}.values())
        for kind in lookups.KINDS
    }
    data_dir = write_tables(
        tmp_path, encoded_ratings=[*encoded, {"rating": 5.0}], **lookup_tables
    )

    result = collect_rows(
        training.train_from_encoded(
            spark, data_dir, data_dir, als=AlsSettings(blocks=2)
        )
    )

    def is_held_out(row: dict) -> bool:
        digest = hashlib.md5(
            f"42|{row['user_idx']}|{row['item_idx']}".encode()
        ).hexdigest()
        return int(digest[:8], 16) % 100 >= 80

    user_factors, item_factors = load_factors(tmp_path / "model")
    assert user_factors.keys() == {
        row["user_id"] for row in encoded if not is_held_out(row)
    }
    expected = [
        {
            **row,
            "prediction": float(
                user_factors[row["user_id"]] @ item_factors[row["parent_asin"]]
            ),
        }
        for row in filter(is_held_out, encoded)
        if row["user_id"] in user_factors and row["parent_asin"] in item_factors
    ]
    test_rmse = rmse(row["prediction"] - row["rating"] for row in expected)
    assert_same_rows(result, [{**row, "rmse": test_rmse} for row in expected])
    assert test_rmse < 0.9 * np.std([row["rating"] for row in expected])
    user_indexes = {row["user_id"]: row["user_idx"] for row in encoded}
    recommendations = read_parquet_rows(tmp_path / "sample_recommendations")
    assert len(recommendations) == 5000
    assert all(
        row["user_idx"] == user_indexes[row["user_id"]] for row in recommendations
    )


def test_promotes_candidate_only_if_rmse_improves(spark, shop, tmp_path):
    def retrain(**settings) -> dict:
        als = AlsSettings(**settings)
        report_df = training.retrain_and_promote(spark, shop, str(tmp_path), als=als)
        return index_by_key(report_df, "model")

    report = retrain()

    models = {
        "current": [
            query_vectors_by_key(query, shop)
            for query in (sql.USER_FACTORS, sql.ITEM_FACTORS)
        ],
        "candidate": load_factors(tmp_path / "live_model"),
    }
    test_rows = [
        r
        for r in collect_rows(run_sql(ratings_sql.SPLIT_RATINGS, shop))
        if r["split"] == "test"
    ]
    errors = {
        name: {
            i: user_factors[row["user_id"]] @ item_factors[row["parent_asin"]]
            - row["rating"]
            for i, row in enumerate(test_rows)
            if row["user_id"] in user_factors and row["parent_asin"] in item_factors
        }
        for name, (user_factors, item_factors) in models.items()
    }
    common_indexes = errors["current"].keys() & errors["candidate"].keys()
    for name, model_errors in errors.items():
        metrics = [
            len(test_rows),
            len(model_errors),
            len(common_indexes),
            pytest.approx(rmse(model_errors[i] for i in common_indexes)),
        ]
        assert list(report[name].values()) == [name, *metrics, name == "candidate"]

    report = retrain(regularization=5.0, iterations=1)
    assert report["current"]["is_live"] and not report["candidate"]["is_live"]
    assert load_model(spark, str(tmp_path / "live_model")).settings == AlsSettings()


def test_refit_trains_on_all_filtered_ratings(spark, shop):
    exported = {
        (row["kind"], row["id"]): row
        for row in collect_rows(training.als_refit(spark, shop))
    }
    interactions = collect_rows(run_sql(ratings_sql.FILTERED_INTERACTIONS, shop))
    pairs = [
        (("user", row["user_id"]), ("item", row["parent_asin"])) for row in interactions
    ]
    counts = {key: row["rating_count"] for key, row in exported.items()}
    assert counts == Counter(key for pair in pairs for key in pair)
    factors = np.array([[exported[key]["factors"] for key in pair] for pair in pairs])
    assert factors.shape[2] == 10 and (factors >= 0).all()
    ratings = np.array([row["rating"] for row in interactions])
    assert rmse(factors.prod(axis=1).sum(axis=1) - ratings) <= 0.6 * ratings.std()


def test_tuning_saves_model_with_lowest_test_rmse(spark, shop, tmp_path):
    trials = collect_rows(training.als_tuning(spark, shop, str(tmp_path)))
    param_grid = [
        (rank, Decimal(reg)) for rank in (5, 10) for reg in ("0.03", "0.10", "0.30")
    ]
    assert [(row["model_rank"], row["reg_param"]) for row in trials] == param_grid
    assert len({row["test_rows"] for row in trials}) == 1
    for rank_trials in (trials[:3], trials[3:]):
        assert (np.diff([row["train_rmse"] for row in rank_trials]) > 0).all()
    (best_trial,) = (row for row in trials if row["is_best"])
    assert (
        best_trial["test_rmse"]
        == min(row["test_rmse"] for row in trials)
        < get_baseline_rmse(shop)
    )
    saved_settings = load_model(spark, str(tmp_path / "model")).settings
    assert (saved_settings.rank, saved_settings.regularization) == (
        best_trial["model_rank"],
        float(best_trial["reg_param"]),
    )


@pytest.mark.parametrize("tables", ["shop", "messy_shop"])
def test_fold_in_factors_satisfy_kkt_conditions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    user_factors, item_factors = (
        query_vectors_by_key(query, data_dir)
        for query in (sql.USER_FACTORS, sql.ITEM_FACTORS)
    )
    interactions_by_user = defaultdict(list)
    for row in collect_rows(run_sql(ratings_sql.LATEST_RATINGS, data_dir)):
        if row["user_id"] not in user_factors and row["parent_asin"] in item_factors:
            interactions_by_user[row["user_id"]].append(
                (item_factors[row["parent_asin"]], row["rating"])
            )

    result = index_by_key(training.fold_in_users(spark, data_dir), "user_id")

    assert result.keys() == interactions_by_user.keys() and result
    for user_id, row in result.items():
        item_matrix, ratings = map(np.array, zip(*interactions_by_user[user_id]))
        x = np.array(row["factors"])
        penalty = 0.1 * len(ratings)
        residual = item_matrix @ x - ratings
        gradient = item_matrix.T @ residual + penalty * x
        assert row["rating_count"] == len(ratings)
        assert (
            (x >= 0).all()
            and (gradient > -1e-8).all()
            and np.abs(gradient * x).max() < 1e-8
        )
        assert row["loss"] == pytest.approx(residual @ residual + penalty * x @ x)


@pytest.mark.parametrize("tables", ["shop", "messy_shop"])
def test_cold_item_factors_match_closed_form_ridge_regression(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    embeddings = query_vectors_by_key(sql.PRODUCT_VECTORS, data_dir)
    unit_vectors = {
        key: v / np.linalg.norm(v) for key, v in embeddings.items() if v.any()
    }
    factors = query_vectors_by_key(sql.ITEM_FACTORS, data_dir)
    train_ids = sorted(unit_vectors.keys() & factors.keys())
    features = np.array([unit_vectors[k] for k in train_ids])
    targets = np.array([factors[k] for k in train_ids])
    centred = features - features.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + np.eye(64), centred.T @ targets)

    result = index_by_key(
        training.cold_item_factors(spark, data_dir, str(tmp_path)), "parent_asin"
    )

    assert result.keys() == unit_vectors.keys() - factors.keys() and result
    for key, row in result.items():
        expected = (unit_vectors[key] - features.mean(axis=0)) @ weights + targets.mean(
            axis=0
        )
        np.testing.assert_allclose(row["factors"], np.maximum(expected, 0), atol=1e-9)
    assert len(read_parquet_rows(tmp_path / "factor_mapping")) == 10


def test_warm_start_preserves_trained_factors_and_increases_coverage(
    spark, messy_shop, tmp_path
):
    warm_rows = collect_rows(
        training.warm_start_model(spark, messy_shop, str(tmp_path))
    )
    warm_by_key = {(row["kind"], row["id"]): row for row in warm_rows}
    assert (
        len({(row["kind"], row["idx"]) for row in warm_rows})
        == len(warm_by_key)
        == len(warm_rows)
    )
    for old_row in collect_rows(run_sql(training_sql.RESTORED_MODEL, messy_shop)):
        new_row = warm_by_key[old_row["kind"], old_row["id"]]
        assert new_row["idx"] == old_row["idx"] and (
            new_row["origin"] == "trained"
        ) == bool(old_row["factors"])
        assert old_row["factors"] in (None, new_row["factors"])
    for row in collect_rows(training.cold_item_factors(spark, messy_shop)):
        estimated_row = warm_by_key["item", row["parent_asin"]]
        assert estimated_row["origin"] == "estimated"
        np.testing.assert_allclose(estimated_row["factors"], row["factors"], rtol=1e-6)

    ranked_df = ranking.hybrid_rank(
        spark, Inputs(messy_shop, model=str(tmp_path / "warm_model"))
    )
    assert ranked_df.count() > run_sql(ranking_sql.HYBRID_RANKING, messy_shop).num_rows


def test_save_replaces_model_and_load_rejects_incomplete_model(spark, shop, tmp_path):
    path = tmp_path / "model"
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(path))
    old_model = Workspace(spark, shop).model()
    save_model(old_model, str(path))
    save_model(
        RatingModel(
            old_model.users.limit(2), old_model.items.limit(3), AlsSettings(seed=1)
        ),
        str(path),
    )
    new_model = load_model(spark, str(path))
    assert (new_model.users.count(), new_model.items.count(), new_model.settings) == (
        2,
        3,
        AlsSettings(seed=1),
    )

    next(max(path.iterdir()).glob("part-*")).unlink()
    with pytest.raises(FileNotFoundError, match="not complete"):
        load_model(spark, str(path))


def test_interrupted_save_keeps_previous_model_active(spark, small_shop, tmp_path):
    old_model = Workspace(spark, small_shop).model()
    new_model = RatingModel(
        old_model.users.limit(2), old_model.items, AlsSettings(seed=1)
    )

    def simulate_interrupted_save() -> None:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Interrupted):
            interrupt_at_marker(patch, written=False)
            save_model(new_model, str(tmp_path))

    simulate_interrupted_save()
    with pytest.raises(FileNotFoundError, match="not complete"):
        load_model(spark, str(tmp_path))
    save_model(old_model, str(tmp_path))
    simulate_interrupted_save()
    active_model = load_model(spark, str(tmp_path))
    save_model(new_model, str(tmp_path))
    assert (active_model.settings, active_model.users.count()) == (
        old_model.settings,
        old_model.users.count(),
    )
    assert load_model(spark, str(tmp_path)).users.count() == 2


def test_jobs_use_saved_model_and_its_cold_start_strategy(spark, messy_shop, tmp_path):
    base_model = Workspace(spark, messy_shop).model()
    path = str(tmp_path / "model")
    save_model(
        RatingModel(base_model.users, base_model.items, AlsSettings(cold_start="zero")),
        path,
    )
    expected = run_sql(ranking_sql.COLD_START_RANKING, messy_shop).drop_columns(
        "is_cold"
    )
    ranked_df = ranking.hybrid_rank(spark, Inputs(messy_shop, model=path))
    assert_same_rows(
        collect_rows(ranked_df.select(expected.column_names)), collect_rows(expected)
    )


def test_recommendations_can_be_filtered_by_user(spark, messy_shop):
    user_ids = ["U0", "U0", "stranger", None]
    all_recommendations = collect_rows(run_sql(ranking_sql.RECOMMENDATIONS, messy_shop))
    result = collect_rows(
        ranking.recommend_for_users(spark, messy_shop, users=user_ids)
    )
    assert_same_rows(
        result, [row for row in all_recommendations if row["user_id"] == "U0"]
    )


def test_imported_model_matches_mllib_predictions(spark, small_shop, tmp_path):
    encoded_df = spark.createDataFrame(run_sql(ratings_sql.ENCODED_RATINGS, small_shop))
    als = ALS(
        rank=3,
        maxIter=2,
        userCol="user_idx",
        itemCol="item_idx",
        coldStartStrategy="drop",
    )
    mllib_model = als.setNumBlocks(1).fit(encoded_df)
    mllib_model.save(str(tmp_path / "mllib"))
    lookup_dfs = (
        encoded_df.select(kind.id, kind.idx).distinct() for kind in lookups.KINDS
    )
    imported_model = import_mllib_model(str(tmp_path / "mllib"), *lookup_dfs)
    predictions = imported_model.predict(
        mllib_model.setPredictionCol("theirs").transform(encoded_df)
    ).toArrow()
    assert predictions.num_rows == encoded_df.count()
    np.testing.assert_allclose(
        predictions["prediction"], predictions["theirs"], atol=1e-5
    )
