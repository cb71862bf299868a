"""Win propensity of open deals, learned from closed deals with Spark MLlib.

Features are assembled with DataFrame joins, each side reduced to one row
per join key first (lead attributes per lead_id, account attributes per
normalised account name, change history per deal_id), so hot accounts and
deals never fan out. They describe the deal, its lead, its account and its
change history, never its final stage, which is the label, and of its change history only
the versions before it closed. A logistic
regression is fitted on closed deals (won = 1, lost = 0) and scores the open
ones. Training is distributed (MLlib aggregates gradients across tasks);
the training frame is persisted for the optimiser's passes and released after.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.rules import is_lost, is_won, space_trim_lower

CATEGORICAL = ["source_key", "industry_key", "lead_status_key", "last_open_stage"]
NUMERIC = ["log_value", "has_value", "log_revenue", "has_account", "n_versions", "days_open", "has_history"]

HASHED_WIDTH = 1024


def deal_features(deals: DataFrame, changes: DataFrame, leads: DataFrame, accounts: DataFrame,
                  won_mode: str = "contains") -> DataFrame:
    """One row per deal with its outcome ('won', 'lost' or 'open') and features."""
    lead_attrs = leads.groupBy("lead_id").agg(
        F.max(space_trim_lower("source")).alias("source_key"),
        F.max(space_trim_lower("status")).alias("lead_status_key"),
    )
    account_attrs = (
        accounts.filter(F.col("account_name").isNotNull())
        .groupBy(space_trim_lower("account_name").alias("_akey"))
        .agg(F.max(space_trim_lower("industry")).alias("industry_key"), F.max("revenue").alias("revenue"))
    )
    won = F.coalesce(is_won("stage", won_mode), F.lit(False))
    lost = F.coalesce(is_lost("stage"), F.lit(False))
    # Only versions before the deal closed: a closing version would reveal the label.
    history = changes.filter(~won & ~lost).groupBy(F.col("deal_id").alias("_hdeal")).agg(
        F.count_distinct("change_seq").alias("n_versions"),
        F.min("changed_at").alias("first_change"),
        F.max_by(space_trim_lower("stage"), "change_seq").alias("last_open_stage"),
    )
    # Stored, the one-row-per-key sides leave a plain shuffle that splits hot accounts and missing leads.
    lead_attrs, account_attrs = lead_attrs.checkpoint(), account_attrs.checkpoint()
    base = deals.select(
        "deal_id", "lead_id", "stage", "value", "close_date", "account_name",
        F.when(won, "won").when(lost, "lost").otherwise("open").alias("outcome"),
        space_trim_lower("account_name").alias("_dkey"),
    )
    j = (
        base.join(lead_attrs, "lead_id", "left")
        .join(account_attrs, F.col("_dkey") == F.col("_akey"), "left")
        .join(history, F.col("deal_id") == F.col("_hdeal"), "left")
    )
    return j.select(
        "deal_id", "stage", "value", "close_date", "account_name", "outcome",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.coalesce(F.col("value").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_value"),
        F.col("value").isNotNull().cast("double").alias("has_value"),
        F.log1p(F.greatest(F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_revenue"),
        F.col("_akey").isNotNull().cast("double").alias("has_account"),
        F.coalesce(F.col("n_versions"), F.lit(0)).cast("double").alias("n_versions"),
        F.coalesce(
            F.date_diff(F.col("close_date"), F.to_date("first_change")).cast("double"), F.lit(0.0)
        ).alias("days_open"),
        F.col("first_change").isNotNull().cast("double").alias("has_history"),
    )


def propensity_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    """Hash the categorical features into a vector of fixed width, assemble it with
    the numeric ones and fit a regularised logistic regression. Free-text
    categories may be many; hashing needs no list of them."""
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="categories", numFeatures=HASHED_WIDTH)
    assembler = VectorAssembler(inputCols=[*NUMERIC, "categories"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                            standardization=True)
    return Pipeline(stages=[hasher, assembler, lr])


def fit_propensity(features: DataFrame, model_path: str, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit on closed deals (label 1 for won, 0 for lost), save the model to
    ``model_path`` and return the saved model.

    Scoring uses the saved copy: it carries no training summary, which holds
    a reference to the session that cannot be shipped to tasks.
    """
    closed = features.filter(F.col("outcome") != "open").withColumn(
        "label", (F.col("outcome") == "won").cast("double")
    ).persist()
    try:
        fitted = propensity_pipeline(reg_param, max_iter).fit(closed)
    finally:
        closed.unpersist()
    fitted.write().save(model_path)
    return PipelineModel.load(model_path)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add win_probability (the model's probability of the won class)."""
    scored = model.transform(features)
    return scored.withColumn("win_probability", vector_to_array("probability")[1])


def deal_win_propensity(deals: DataFrame, changes: DataFrame, leads: DataFrame, accounts: DataFrame,
                        model_path: str, won_mode: str = "contains") -> DataFrame:
    """Open deals (neither won nor lost) with a learned probability of being
    won; the fitted model is kept at ``model_path``."""
    # Fitting and scoring both read the features: checkpoint them once.
    features = deal_features(deals, changes, leads, accounts, won_mode).checkpoint(eager=True)
    open_deals = features.filter(F.col("outcome") == "open")
    columns = ["deal_id", "stage", "value", "close_date", "account_name"]
    if features.filter(F.col("outcome") != "open").isEmpty():
        # Nothing closed to learn from: the open deals stay unscored.
        return open_deals.select(*columns, F.lit(None).cast("double").alias("win_probability"))
    model = fit_propensity(features, model_path)
    return score(model, open_deals).select(*columns, "win_probability")
