"""The scheduled daily chain and the interest model's training job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import MORTGAGE_TARGET, RUN_AS_OF, backfill_dates, open_job
from tidemark.jobs.exports import INVESTMENT_ENTRY, LOAN_ENTRY, run_entry
from tidemark.jobs.ingest import RAW_TABLES, ingest_table
from tidemark.models.scoring import SCORE_COLUMN, TrainedInterestScorer
from tidemark.models.training import fit_interest_model, holdout_split, score_holdout
from tidemark.operators.assemble import assemble, fill_defaults
from tidemark.operators.spine import NO_TARGET, target_spine
from tidemark.plans.customer_features import (
    ACCOUNT,
    CUSTOMER,
    CUSTOMER_GROUPS,
    PRODUCTS,
    TRANSACTION_WINDOWS,
    TRANSACTIONS_GROUP,
    VISIT_WINDOWS,
    WEB_VISITS_GROUP,
)
from tidemark.plans.feature_runs import backfill, compute_groups, materialize
from tidemark.plans.specs import RunParams
from tidemark.plans.training import FeatureLookup, training_set
from tidemark.session import checkpointed


def daily_end_to_end_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load inputs, run the feature job, then the investment and loan exports.

    Returns one row per step: ``step``, ``status`` and ``rows``.  If a
    feature check fails the run stores nothing and the exports are skipped,
    as the scheduled chain stops at a failed task.
    """
    inputs, store = open_job(spark, folder, "daily-run")
    steps = []
    loaded = {}
    for source, table in RAW_TABLES.items():
        loaded[source] = ingest_table(store, inputs[source], table)
        steps.append((f"ingest {table}", "ok", loaded[source].count()))
    store.overwrite(inputs["account_features"], ACCOUNT.latest_table)
    store.overwrite(inputs["account_metadata"], ACCOUNT.metadata_table)
    tables = {**inputs, **loaded}
    result = materialize(spark, store, tables, RunParams(NO_TARGET, RUN_AS_OF))
    steps.append(("feature run", "ok" if result.written else "failed checks", result.report.count()))
    for entry in (INVESTMENT_ENTRY, LOAN_ENTRY):
        if not result.written:
            steps.append((f"export {entry}", "skipped", 0))
            continue
        snapshot = store.read(CUSTOMER.latest_table)
        run = run_entry(spark, tables, store, entry, snapshot=snapshot)
        steps.append((f"export {entry}", "ok", run.delivered.count()))
    return spark.createDataFrame(steps, "step string, status string, rows bigint")


# Every stored customer feature the interest model may learn from.
MODEL_FEATURES = tuple(
    [f"{p}_web_visits_count_in_last_{w}" for w in VISIT_WINDOWS for p in PRODUCTS]
    + [f"transactions_sum_amount_in_last_{w}" for w in TRANSACTION_WINDOWS]
)


def mortgage_interest_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the interest model on a month of history; score every row.

    Positives are the mortgage target's labelled moments, negatives every
    customer at the daily as-of time who is not labelled.  Features are
    looked up as of each row's time.  Moments before a customer's first stored
    day say nothing about interest, so they are neither learned from nor scored;
    in stored rows a missing value counts as 0.  Rows are
    split by customer hash into train and test; every row is returned with
    its split, label and score, so held-out quality can be measured.
    """
    inputs, store = open_job(spark, folder, "model-training")
    backfill(spark, store, inputs, backfill_dates(), CUSTOMER_GROUPS)
    ids = inputs["bank_customers"]
    positives = target_spine(ids, inputs["target_store"], MORTGAGE_TARGET)
    negatives = target_spine(ids, None, NO_TARGET, RUN_AS_OF).join(
        positives.select("customer_id"), "customer_id", "left_anti"
    )
    spine = positives.unionByName(negatives).select("customer_id", "timestamp", "target")
    rows = training_set(store, CUSTOMER, spine, [FeatureLookup("product_features", MODEL_FEATURES)], label="target")
    rows = rows.where(F.coalesce(*MODEL_FEATURES).isNotNull())
    rows = fill_defaults(rows, {f: 0 for f in MODEL_FEATURES}).withColumn(
        "label", (F.col("target") == F.lit(MORTGAGE_TARGET)).cast("double")
    )
    # Fitting and scoring read the rows several times; the lookups run once.
    train, test = holdout_split(checkpointed(rows))
    model = fit_interest_model(train, MODEL_FEATURES)
    keep = ["customer_id", "timestamp", "target", "label"]
    parts = [
        score_holdout(model, train, keep).withColumn("split", F.lit("train")),
        score_holdout(model, test, keep).withColumn("split", F.lit("test")),
    ]
    return reduce(DataFrame.unionByName, parts)


def trained_model_customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the interest model, save it, and score every customer with the loaded model.

    Positives have the features of their labelled moments; negatives are the
    daily run's rows of customers who never had the label.
    """
    inputs, store = open_job(spark, folder, "trained-scores")
    groups = (WEB_VISITS_GROUP, TRANSACTIONS_GROUP)
    zeros = {f: 0 for f in MODEL_FEATURES}

    def features(spine: DataFrame, params: RunParams) -> DataFrame:
        frames = compute_groups(inputs, spine, params, groups)
        return fill_defaults(assemble([frames[g.name] for g in groups], ["customer_id", "timestamp"]), zeros)

    labelled = target_spine(inputs["bank_customers"], inputs["target_store"], MORTGAGE_TARGET)
    positives = features(labelled.where("timestamp is not null"), RunParams(MORTGAGE_TARGET))
    customers = checkpointed(features(target_spine(inputs["bank_customers"], None, NO_TARGET, RUN_AS_OF), RunParams(NO_TARGET, RUN_AS_OF)))
    negatives = customers.join(labelled.select("customer_id"), "customer_id", "left_anti")
    rows = positives.withColumn("label", F.lit(1.0)).unionByName(negatives.withColumn("label", F.lit(0.0)))
    path = f"{store.root}/models/mortgage_interest"
    fit_interest_model(checkpointed(rows), MODEL_FEATURES).write().overwrite().save(path)
    return TrainedInterestScorer.load(path).transform(customers).select("customer_id", SCORE_COLUMN)
