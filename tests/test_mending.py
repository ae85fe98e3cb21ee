"""A mended refresh publishes what holds together and counts the rest."""
import json

from tessera.plans.mending import judge, mended_refresh
from tessera.plans.schema import TABLE_BY_NAME


def _to(target):
    return {"reference": target}


def test_parent_ids_are_not_broadcast(spark):
    rows = spark.createDataFrame([("l1", "a", "o1"), ("l2", "b", "gone")], "id string, name string, managing_organization_id string")
    held = {"organization": spark.createDataFrame([("o1",)], "id string")}
    judged = judge(rows, TABLE_BY_NAME["location"], held)
    assert {(r.id, r.reason) for r in judged.collect()} == {("l1", None), ("l2", "managing_organization_id: missing_parent")}
    assert "Broadcast" not in judged._jdf.queryExecution().executedPlan().toString()
