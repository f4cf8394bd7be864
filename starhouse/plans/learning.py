"""Learned estimates: a player's market value and a transfer's fee.

Both models are gradient-boosted trees from ``pyspark.ml`` trained on Spark: features are built
with joins and aggregations over the raw tables, categorical columns are indexed and one-hot
encoded (unknown categories kept), and targets are ``log1p`` of euros so that a few record fees
do not dominate the loss. Rows are split into train and test by a hash of their key, so the
split does not depend on partitioning; every row is scored, labelled or not.

Each model returns its scored rows; ``evaluate`` compares test-split error with the error of
predicting the training mean, the baseline a useful model must beat.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.operators.asof import asof_join
from starhouse.plans.valuations import daily_valuations
from starhouse.session import cut_lineage
from starhouse.sources.tables import read_table

TEST_SHARE_BUCKETS = 5  # one hash bucket in five is held out for testing
SEED = 7


def _split(*keys: str) -> Column:
    return F.when(F.pmod(F.xxhash64(*keys), F.lit(TEST_SHARE_BUCKETS)) == 0, "test").otherwise("train")


def _gbt_pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    """Index, encode and assemble the features, then fit boosted trees whose depth and number of
    rounds are chosen on a validation share of the training rows. The grid includes shallow,
    short models, so a target the features do not explain ends close to the training mean
    instead of fitting noise."""
    indexed = [f"{c}_index" for c in categorical]
    encoded = [f"{c}_vector" for c in categorical]
    gbt = GBTRegressor(
        featuresCol="features", labelCol=label, stepSize=0.1, minInstancesPerNode=10,
        subsamplingRate=0.8, seed=SEED,
    )
    grid = ParamGridBuilder().addGrid(gbt.maxDepth, [1, 4]).addGrid(gbt.maxIter, [5, 30]).build()
    tuned = TrainValidationSplit(
        estimator=gbt, estimatorParamMaps=grid, trainRatio=0.8, seed=SEED,
        evaluator=RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse"),
    )
    return Pipeline(stages=[
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep"),
        tuned,
    ])


MISSING = -1.0  # stands for a missing numeric feature; trees split it off from real values


def _fit_and_score(features: DataFrame, target: str, categorical, numeric) -> DataFrame:
    # The feature table is materialized once: the validation fits and the final scoring all read
    # it, instead of re-running the joins (and the as-of join) behind it for every fit.
    features = cut_lineage(features.select(
        *[c for c in features.columns if c not in numeric],
        *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(MISSING)).alias(c)
          for c in numeric],
    ))
    labelled = features.filter(F.col(target).isNotNull())
    model = _gbt_pipeline(categorical, numeric, "label").fit(
        labelled.filter(F.col("split") == "train").withColumn("label", F.log1p(target))
    )
    return model.transform(features).withColumn("prediction", F.greatest(F.expm1("prediction"), F.lit(0.0)))


def evaluate(scored: DataFrame, target: str, predicted: str) -> DataFrame:
    """Test-split RMSE in log space for the model and for the training-mean baseline."""
    train_mean = F.lit(scored.filter((F.col("split") == "train") & F.col(target).isNotNull()).select(
        F.avg(F.log1p(target))
    ).first()[0])
    test = scored.filter((F.col("split") == "test") & F.col(target).isNotNull())
    err = F.log1p(predicted) - F.log1p(target)
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(train_mean - F.log1p(target), 2))).alias("baseline_rmse"),
    )


def _career(appearances: DataFrame) -> DataFrame:
    latest = appearances.select(F.max("date")).scalar()
    recent = F.col("date") >= F.date_sub(latest, 365)
    return appearances.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum("goals"), F.lit(0)).alias("goals"),
        F.coalesce(F.sum("assists"), F.lit(0)).alias("assists"),
        F.coalesce(F.sum("minutes_played"), F.lit(0)).alias("minutes"),
        F.count_if(recent).alias("recent_games"),
        F.coalesce(F.sum(F.when(recent, F.col("minutes_played"))), F.lit(0)).alias("recent_minutes"),
        F.coalesce(F.sum(F.when(recent, F.col("goals") + F.col("assists"))), F.lit(0)).alias("recent_scoring"),
    )


def _career_by_day(appearances: DataFrame) -> DataFrame:
    """Each player's record up to and including every day with a game, as a struct ``career`` dated
    the day after, so that a transfer on the day of a game does not see that game."""
    days = appearances.filter(F.col("date").isNotNull()).groupBy("player_id", "date").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(out)
          for c, out in (("goals", "goals"), ("assists", "assists"), ("minutes_played", "minutes"))],
    )
    history = Window.partitionBy("player_id").orderBy(F.unix_date("date"))
    so_far, year = history.rangeBetween(Window.unboundedPreceding, 0), history.rangeBetween(-365, 0)
    return days.select("player_id", F.date_add("date", 1).alias("known_from"), F.struct(
        *[F.sum(c).over(so_far).alias(c) for c in ("games", "goals", "assists", "minutes")],
        F.sum("games").over(year).alias("recent_games"),
        F.sum("minutes").over(year).alias("recent_minutes"),
        F.sum(F.col("goals") + F.col("assists")).over(year).alias("recent_scoring"),
    ).alias("career"))


def _club_features(clubs: DataFrame, prefix: str) -> DataFrame:
    return clubs.select(
        F.col("club_id").alias(f"{prefix}_club_id"),
        F.col("squad_size").alias(f"{prefix}_squad_size"),
        F.col("average_age").alias(f"{prefix}_average_age"),
        F.col("foreigners_percentage").alias(f"{prefix}_foreigners_percentage"),
        F.col("national_team_players").alias(f"{prefix}_national_team_players"),
        F.log1p("total_market_value").alias(f"{prefix}_log_club_value"),
        F.col("domestic_competition_id").alias(f"{prefix}_competition"),
    )


CAREER_NUMERIC = ["games", "goals", "assists", "minutes", "recent_games", "recent_minutes", "recent_scoring"]
CLUB_NUMERIC = ["squad_size", "average_age", "foreigners_percentage", "national_team_players", "log_club_value"]


def market_value_model(players: DataFrame, appearances: DataFrame, clubs: DataFrame) -> dict[str, DataFrame]:
    """Predict every player's market value from age, position, club, competition and record,
    together with the player's highest value so far (the value history the players table holds).

    Returns ``scores`` (player_id, market_value_in_eur, predicted_market_value, split) and
    ``evaluation`` (test rows, model and baseline RMSE of log1p euros).
    """
    as_of = appearances.select(F.max("date")).scalar()
    features = (
        players.select(
            "player_id", "market_value_in_eur", "current_club_id",
            F.log1p("highest_market_value_in_eur").alias("log_highest_value"),
            F.coalesce("position", F.lit("unknown")).alias("position"),
            F.coalesce("sub_position", F.lit("unknown")).alias("sub_position"),
            F.coalesce("current_club_domestic_competition_id", F.lit("unknown")).alias("competition"),
            (F.datediff(as_of, "date_of_birth") / 365.25).alias("age"),
            F.col("height_in_cm").cast("double").alias("height"),
            (F.year(as_of) - F.col("last_season")).alias("seasons_since_last"),
        )
        .join(_career(appearances), "player_id", "left")
        .join(_club_features(clubs, "club"), F.col("current_club_id") == F.col("club_club_id"), "left")
        .withColumn("split", _split("player_id"))
    )
    numeric = [
        "log_highest_value", "age", "height", "seasons_since_last", *CAREER_NUMERIC,
        *[f"club_{c}" for c in CLUB_NUMERIC],
    ]
    scored = _fit_and_score(features, "market_value_in_eur", ["position", "sub_position", "competition"], numeric)
    scores = scored.select(
        "player_id", "market_value_in_eur", F.col("prediction").alias("predicted_market_value"), "split"
    )
    return {"scores": scores, "evaluation": evaluate(scores, "market_value_in_eur", "predicted_market_value")}


def transfer_fee_model(
    transfers: DataFrame, player_valuations: DataFrame, players: DataFrame, appearances: DataFrame,
    clubs: DataFrame,
) -> dict[str, DataFrame]:
    """Predict every transfer's fee from the player's valuation, age and record and both clubs.

    The valuation is the player's latest one on or before the transfer and the record ends the day
    before it (as-of joins), so nothing that came later is used. Returns ``scores`` (one row per
    transfers row, repeats kept) and ``evaluation``.
    """
    keys = ["player_id", "transfer_date", "from_club_id", "to_club_id", "transfer_fee"]
    features = transfer_features(transfers, player_valuations, players, appearances, clubs)
    numeric = [
        "log_valuation", "log_listed_value", "age", "transfer_year", *CAREER_NUMERIC,
        *[f"{side}_{c}" for side in ("seller", "buyer") for c in CLUB_NUMERIC],
    ]
    scored = _fit_and_score(features, "transfer_fee", ["position", "seller_league", "buyer_league"], numeric)
    scores = scored.select(
        *keys, "valuation_value", F.col("prediction").alias("predicted_fee"), "split"
    )
    return {"scores": scores, "evaluation": evaluate(scores, "transfer_fee", "predicted_fee")}


def transfer_features(
    transfers: DataFrame, player_valuations: DataFrame, players: DataFrame, appearances: DataFrame,
    clubs: DataFrame,
) -> DataFrame:
    """What is known about each transfer on its day: one row per transfers row, repeats kept."""
    keys = ["player_id", "transfer_date", "from_club_id", "to_club_id", "transfer_fee"]
    valued = asof_join(
        transfers.select(*keys, F.col("market_value_in_eur").alias("listed_value")),
        daily_valuations(player_valuations),
        key="player_id", left_date="transfer_date", right_date="valuation_date",
        right_value="market_value_in_eur", out_date="valuation_date", out_value="valuation_value",
    )
    with_record = asof_join(
        valued, _career_by_day(appearances),
        key="player_id", left_date="transfer_date", right_date="known_from",
        right_value="career", out_date="record_from", out_value="career",
    )
    profile = players.select(
        "player_id", F.year("date_of_birth").alias("birth_year"),
        F.coalesce("position", F.lit("unknown")).alias("position"),
    )
    return (
        with_record.select("*", "career.*").drop("career", "record_from")
        .join(profile, "player_id", "left")
        .join(_club_features(clubs, "seller"), F.col("from_club_id") == F.col("seller_club_id"), "left")
        .join(_club_features(clubs, "buyer"), F.col("to_club_id") == F.col("buyer_club_id"), "left")
        .select(
            "*",
            F.log1p("valuation_value").alias("log_valuation"),
            F.log1p("listed_value").alias("log_listed_value"),
            (F.year("transfer_date") - F.col("birth_year")).alias("age"),
            F.year("transfer_date").alias("transfer_year"),
            F.coalesce("seller_competition", F.lit("unknown")).alias("seller_league"),
            F.coalesce("buyer_competition", F.lit("unknown")).alias("buyer_league"),
        )
        .withColumn("split", _split("player_id", "transfer_date"))
    )


def run_market_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_value_model(
        read_table(spark, data_dir, "players"), read_table(spark, data_dir, "appearances"),
        read_table(spark, data_dir, "clubs"),
    )["scores"]


def run_transfer_fee_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return transfer_fee_model(
        read_table(spark, data_dir, "transfers"), read_table(spark, data_dir, "player_valuations"),
        read_table(spark, data_dir, "players"), read_table(spark, data_dir, "appearances"),
        read_table(spark, data_dir, "clubs"),
    )["scores"]
