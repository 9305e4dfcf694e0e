"""Robot detection based on browsing behaviour.

Without labels, each session is scored against all the others. Sessions are weighted equally;
otherwise a crawler with a third of all views would dominate the baseline. When robots are too
common to be outliers, a classifier is trained on the same features using reviewed sessions.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import DAY
from shoptrail.functions.columns import or_zero
from shoptrail.functions.rules import page_number
from shoptrail.operators.joins import salted_join
from shoptrail.operators.sessions import with_previous_view
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources.scratch import stage

# Standard deviation floors, so small differences don't inflate z-scores when sessions are nearly
# identical. Features are log-scaled, so these are about 50% for days and 10% for the rest.
_MIN_STDDEVS = {
    "length": 0.1,
    "days": 0.4,
    "speed": 0.1,
    "regularity": 0.1,
    "odd_order": 0.1,
}
# At this many transitions, a session's timing and page order z-scores are halved to allow for noise.
_PRIOR_TRANSITIONS = 10
# The combined z-score that maps to a score of 0.5, and the extra margin for sessions with a purchase.
_ROBOT_Z_THRESHOLD = 6.0
_BUYER_ALLOWANCE = 1.5


def robot_scores(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Score every session that has a view from 0 (human-like) to 1 (robot-like).

    Five z-score columns measure how far the session lies above the mean: ``length_z`` for view
    count, ``days_z`` for active days, ``speed_z`` for short gaps between views, ``regularity_z``
    for uniform gaps, and ``odd_order_z`` for rare page transitions. ``robot_score`` increases with
    positive z-scores, and also with a speed far below the mean, such as a rate-limited crawler's.
    ``is_robot`` is true for scores of at least 0.5.
    """
    return _score_sessions(_steps(views), purchases)


def drop_robot_views(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Drop the views of sessions that ``robot_scores`` flags as robots."""
    steps = _steps(views)
    robots = stage(
        _score_sessions(steps, purchases)
        .filter("is_robot")
        .select(*SESSION_KEY, "views"),
        "robots",
    )
    return salted_join(
        steps.select(views.columns), robots, SESSION_KEY, "left_anti", left_rows="views"
    )


def classify_sessions(
    views: DataFrame, reviews: DataFrame, hold_out_one_in: int = 4
) -> DataFrame:
    """Predict each session's ``robot_chance`` with a random forest on length, timing and page order.

    ``reviews`` label sessions with a case-insensitive ``verdict`` of robot or person. The majority
    vote becomes ``reviewed_as``; ties stay unlabelled and other verdicts are ignored. A fixed
    fraction of sessions is ``held_out`` for evaluation. Without training data, all predictions are 0.
    """
    vote = F.when(F.lower("verdict") == "robot", 1).when(
        F.lower("verdict") == "person", -1
    )
    normalized_keys = (F.upper(name).alias(name) for name in SESSION_KEY)
    votes = reviews.groupBy(*normalized_keys).agg(F.sum(vote).alias("votes"))
    sessions = _session_features(_steps(views)).join(votes, list(SESSION_KEY), "left")
    sessions = stage(sessions, "reviewed_sessions").withColumns(
        {
            "held_out": F.pmod(F.xxhash64(*SESSION_KEY), F.lit(hold_out_one_in)) == 0,
            "label": F.when(F.col("votes") > 0, 1.0).when(F.col("votes") < 0, 0.0),
            "features": array_to_vector(F.array(*map(or_zero, _MIN_STDDEVS))),
        }
    )
    training = sessions.filter(~F.col("held_out") & F.col("label").isNotNull())
    probability = F.lit(0.0)
    if not training.isEmpty():
        # Regression on 0/1 labels predicts the probability. A classifier's model references the
        # SparkSession, which can't be serialized for tasks once an Observation has been used in it.
        forest = RandomForestRegressor(
            numTrees=30, maxDepth=8, minInstancesPerNode=3, seed=0
        )
        sessions = forest.fit(training).transform(sessions)
        probability = F.col("prediction")
    verdict = F.when(F.col("label") == 1, "robot").when(F.col("label") == 0, "person")
    return sessions.select(
        *SESSION_KEY,
        "views",
        verdict.alias("reviewed_as"),
        "held_out",
        probability.alias("robot_chance"),
        (probability >= 0.5).alias("is_robot"),
    )


def _steps(views: DataFrame) -> DataFrame:
    return stage(with_previous_view(views), "steps")


def _score_sessions(steps: DataFrame, purchases: DataFrame) -> DataFrame:
    sessions = stage(_session_features(steps), "session_traits")
    feature_stats = sessions.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in _MIN_STDDEVS
        )
    ).first()
    transition_count = F.col("views") - 1

    def z_score(feature: str) -> Column:
        mean, stddev = (value or 0.0 for value in feature_stats[feature])
        weight = (
            1
            if feature in ("length", "days")
            else transition_count / (transition_count + _PRIOR_TRANSITIONS)
        )
        return or_zero(
            (F.col(feature) - mean) / max(stddev, _MIN_STDDEVS[feature]) * weight
        )

    def anomaly_score(feature: str) -> Column:
        return F.greatest(
            z_score(feature), -z_score(feature) if feature == "speed" else F.lit(0)
        )

    combined_z = F.sqrt(sum(anomaly_score(feature) ** 2 for feature in _MIN_STDDEVS))
    allowance = F.when(F.col("purchases") > 0, _BUYER_ALLOWANCE).otherwise(0)
    score = 1 / (1 + F.exp(_ROBOT_Z_THRESHOLD + allowance - combined_z))
    purchase_counts = purchases.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("purchases")
    )
    return sessions.join(purchase_counts, list(SESSION_KEY), "left").select(
        *SESSION_KEY,
        "views",
        or_zero("purchases").alias("purchases"),
        F.exp(-F.col("speed")).alias("typical_gap_s"),
        *(z_score(feature).alias(f"{feature}_z") for feature in _MIN_STDDEVS),
        score.alias("robot_score"),
        (score >= 0.5).alias("is_robot"),
    )


def _session_features(steps: DataFrame) -> DataFrame:
    """Compute each session's view count and features, where higher values are more robot-like."""
    steps = steps.select(
        *SESSION_KEY,
        page_number("previous_page").alias("source"),
        page_number("page").alias("target"),
        F.log("gap_s").alias("log_gap"),
        (F.col("gap_s") > F.pmod("epoch_s", F.lit(DAY))).alias("passes_midnight"),
    )
    # Pages are keyed by page number here, so there are at most 100 transitions to broadcast.
    session_count = F.approx_count_distinct(F.xxhash64(*SESSION_KEY)).alias("takers")
    transition_probability = F.col("takers") / F.sum("takers").over(
        Window.partitionBy("source")
    )
    surprisals = (
        steps.dropna()
        .groupBy("source", "target")
        .agg(session_count)
        .select("source", "target", (-F.log(transition_probability)).alias("surprise"))
    )
    return (
        steps.join(F.broadcast(surprisals), ["source", "target"], "left")
        .groupBy(*SESSION_KEY)
        .agg(
            F.count("*").alias("views"),
            F.log(F.count("*")).alias("length"),
            F.log(F.count_if("passes_midnight") + 1).alias("days"),
            (-F.avg("log_gap")).alias("speed"),
            (-F.log(F.stddev("log_gap") + _MIN_STDDEVS["regularity"])).alias(
                "regularity"
            ),
            F.avg("surprise").alias("odd_order"),
        )
    )
