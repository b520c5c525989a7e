"""Which campaign to offer each shopper next."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import trees
from custlens.operators.metrics import roc_auc
from custlens.operators.sampling import split_part
from custlens.session import job_path, materialize
from custlens.sources.schemas import CAMPAIGN_COLUMNS, CLUSTERING_FEATURES
from custlens.sources.tables import read_table

FITS_AT_ONCE = 4
CAMPAIGNS = {flag.removeprefix("accepted_"): flag for flag in CAMPAIGN_COLUMNS}


def acceptance_model(offered: DataFrame, flag: str, n: int, accepted: int):
    """A logistic model of `flag`, whose mean probability equals the acceptance rate; None where all answers agree."""
    if accepted in (0, n):
        return None
    return LogisticRegression(featuresCol=trees.FEATURES, labelCol=flag, maxIter=100, tol=1e-8).fit(offered)


def with_chance(model, rows: DataFrame, name: str, rate: float) -> DataFrame:
    """Add the probability of acceptance; without a model it is the same for all."""
    if model is None:
        return rows.withColumn(name, F.lit(float(rate)))
    named = model.copy({model.probabilityCol: "_both", model.rawPredictionCol: "", model.predictionCol: ""})
    return named.transform(rows).withColumn(name, F.get(vector_to_array("_both"), F.lit(1))).drop("_both")


def _answers(condition: Column | None = None) -> list[Column]:
    """Offers and acceptances of every campaign, among the rows that meet a condition."""
    flags = {name: F.col(flag) if condition is None else F.when(condition, F.col(flag)) for name, flag in CAMPAIGNS.items()}
    return [F.struct(F.count(flag).alias("n"), F.coalesce(F.sum(flag), F.lit(0)).alias("accepted")).alias(name) for name, flag in flags.items()]


def next_campaign_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each shopper the chance of accepting every campaign never offered to them, and which to offer next.

    Each campaign's acceptance is learned from all shoppers who were offered
    it. A report tells how well a model fitted on 70 % of them ranks and rates
    the others. The recommended campaigns are written as a table of their own.
    """
    offers = read_table(spark, tables_dir, "segment_campaigns").select("row_id", *CAMPAIGN_COLUMNS)
    shoppers = read_table(spark, tables_dir, "segment_features").join(offers, "row_id", "left")
    part = split_part(F.col("row_id"))
    rows = materialize(
        trees.assemble(shoppers, CLUSTERING_FEATURES).select("row_id", trees.FEATURES, *CAMPAIGN_COLUMNS, part.alias("part")),
        "campaign_offers",
    )
    answers = rows.agg(*_answers()).first()
    in_training = rows.agg(*_answers(F.col("part") == "train")).first()
    offered = {name: flag for name, flag in CAMPAIGNS.items() if answers[name]["n"]}

    def fit(task: tuple[str, bool]):
        name, held_out = task
        data = rows.where(F.col(offered[name]).isNotNull())
        if held_out:
            return acceptance_model(data.where("part = 'train'"), offered[name], *in_training[name])
        return acceptance_model(data, offered[name], *answers[name])

    tasks = [(name, held_out) for name in offered for held_out in (True, False)]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        models = dict(zip(tasks, pool.map(fit, tasks)))

    _report(rows, offered, models, in_training).write.mode("overwrite").parquet(
        job_path(spark, tables_dir, "reports", "campaign_offers")
    )
    scored = rows
    for name in offered:
        scored = with_chance(models[name, False], scored, name, answers[name]["accepted"] / answers[name]["n"])
    chances = [
        F.when(F.col(flag).isNull(), F.struct(F.col(name).alias("probability"), F.lit(-place).alias("order"), F.lit(name).alias("campaign")))
        for place, (name, flag) in enumerate(offered.items())
    ]
    open_ = F.array_compact(F.array(*chances)) if chances else F.array().cast("array<struct<probability:double,order:int,campaign:string>>")
    table = (
        scored.select("row_id", open_.alias("open"))
        .select("row_id", F.array_max("open").alias("best"), F.explode("open").alias("offer"))
        .select("row_id", "offer.campaign", "offer.probability", (F.col("offer.order") == F.col("best.order")).alias("recommended"))
    )
    table = materialize(table, "campaign_chances")
    table.where("recommended").drop("recommended").write.mode("overwrite").parquet(
        job_path(spark, tables_dir, "tables", "next_campaigns")
    )
    return table


def _report(rows: DataFrame, offered: dict, models: dict, in_training) -> DataFrame:
    """Per campaign over held-out shoppers: their number, acceptance rate, mean probability and area under the ROC curve."""
    scored = rows.where("part = 'test'")
    for name in offered:
        n, accepted = in_training[name]
        scored = with_chance(models[name, True], scored, name, accepted / n if n else 0.0)
    pairs = [F.struct(F.lit(name).alias("campaign"), F.col(flag).alias("label"), F.col(name).alias("chance")) for name, flag in offered.items()]
    if not pairs:
        return rows.sparkSession.createDataFrame([], "campaign string, n long, rate double, mean_probability double, auc double")
    scores = materialize(scored.select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*").where("label is not null"), "held_out_offers")
    sizes = scores.groupBy("campaign").agg(
        F.count("label").alias("n"), F.avg("label").alias("rate"), F.avg("chance").alias("mean_probability")
    )
    probability = F.array(1 - F.col("chance"), F.col("chance"))
    areas = roc_auc(scores.withColumn("probability", probability), "label", "probability", by=["campaign"], classes=(1,))
    return sizes.join(areas.select("campaign", "auc"), "campaign", "left")
