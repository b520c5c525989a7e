"""Chances of campaigns that shoppers were never offered, and the recommended ones."""

from collections import defaultdict

from pyspark.sql import functions as F

from custlens.plans.campaign_jobs import CAMPAIGNS, next_campaign_offer
from custlens.session import job_path
from custlens.sources.schemas import CLUSTERING_FEATURES
from custlens.sources.tables import read_table


def test_every_missing_offer_gets_a_chance(spark, medium):
    flags = {row["row_id"]: row for row in read_table(spark, medium, "segment_campaigns").collect()}
    wanted = {
        (row["row_id"], name)
        for row in read_table(spark, medium, "segment_features").select("row_id").collect()
        for name, flag in CAMPAIGNS.items()
        if row["row_id"] not in flags or flags[row["row_id"]][flag] is None
    }
    found = next_campaign_offer(spark, medium).collect()
    assert {(row["row_id"], row["campaign"]) for row in found} == wanted and len(found) == len(wanted)
    offers = defaultdict(list)
    for row in found:
        assert 0 <= row["probability"] <= 1
        offers[row["row_id"]].append(row)
    best = {}
    for key, rows in offers.items():
        first = min(rows, key=lambda row: (-row["probability"], row["campaign"]))
        assert [row["campaign"] for row in rows if row["recommended"]] == [first["campaign"]]
        best[key] = first["campaign"]
    kept = spark.read.parquet(job_path(spark, medium, "tables", "next_campaigns")).collect()
    assert {row["row_id"]: row["campaign"] for row in kept} == best
    report = spark.read.parquet(job_path(spark, medium, "reports", "campaign_offers")).collect()
    assert {row["campaign"] for row in report} == set(CAMPAIGNS)
    assert all(abs(row["rate"] - row["mean_probability"]) < 0.05 for row in report)
    # Not every campaign's answers depend on what is known about shoppers.
    assert max(row["auc"] for row in report) > 0.6


def test_campaigns_with_one_answer_or_none(spark, tmp_path):
    shoppers = spark.range(60).select(
        F.col("id").alias("row_id"), *[(F.col("id") % (3 + place)).cast("int").alias(c) for place, c in enumerate(CLUSTERING_FEATURES)]
    )
    odd = (F.col("id") % 2).cast("int")
    half = F.col("id") < 30
    flags = {
        "accepted_cmp1": F.when(half, 0),
        "accepted_cmp2": F.when(half, 1),
        "accepted_cmp3": F.lit(None).cast("int"),
        "accepted_cmp4": F.when(half, odd),
        "accepted_cmp5": odd,
    }
    answers = spark.range(50).select(F.col("id").alias("row_id"), *[flag.alias(name) for name, flag in flags.items()])
    shoppers.write.parquet(str(tmp_path / "segment_features.parquet"))
    answers.write.parquet(str(tmp_path / "segment_campaigns.parquet"))
    found = next_campaign_offer(spark, str(tmp_path)).collect()
    chances = defaultdict(dict)
    for row in found:
        chances[row["campaign"]][row["row_id"]] = row["probability"]
    assert {name: len(rows) for name, rows in chances.items()} == {"cmp1": 30, "cmp2": 30, "cmp4": 30, "cmp5": 10}
    assert set(chances["cmp1"].values()) == {0.0} and set(chances["cmp2"].values()) == {1.0}
    assert all(row["campaign"] == "cmp2" for row in found if row["recommended"])
