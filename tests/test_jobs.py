"""The run_* jobs write their topic folders."""

import os
import tempfile

from shopstream import session
from shopstream.plans import feedback, inventory, orders, votes


def test_order_routing_job(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="jobs-")
    audit = orders.run_order_routing(spark, tables_dir, out)
    outputs = sorted(os.listdir(f"{out}/orders-routed"))
    assert [o for o in outputs if o.startswith("output=")] == [
        "output=fraud", "output=pattern_notplastic", "output=pattern_plastic", "output=reward", "output=storage"]
    assert audit["fraud_orders"] == orders.order_fraud_amounts(spark, tables_dir).count()
    assert audit["fraud_orders"] == spark.read.text(f"{out}/printed/fraud-audit").count()


def test_feedback_and_vote_jobs(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="jobs-")
    feedback.run_feedback(spark, tables_dir, out)
    votes.run_flashsale(spark, tables_dir, out)
    for topic in ["feedback-good", "feedback-bad", "feedback-good-count", "feedback-bad-count-word",
                  "flashsale-vote-user-item", "flashsale-vote-one-result"]:
        assert os.path.exists(f"{out}/{topic}/_SUCCESS"), topic
    got = spark.read.parquet(f"{out}/feedback-good-count").count()
    assert got == feedback.feedback_location_counts(spark, tables_dir).where("sentiment = 'good'").count()


def test_inventory_job(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="jobs-")
    inventory.run_inventory(spark, tables_dir, out)
    assert spark.read.parquet(f"{out}/inventory-hopping").count() == inventory.inventory_hopping(spark, tables_dir).count()


def test_job_folders_stay_in_the_store_of_the_checkpoint_folder(monkeypatch):
    monkeypatch.setattr(session, "checkpoint_root", lambda *_, **__: "viewfs://cluster/ckpt/")
    assert session.job_folder(None, "x").startswith("viewfs://cluster/ckpt/x-")
