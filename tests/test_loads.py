"""Loads over folders that change, and over gzip export files."""
import gzip
import json

import pytest

from made_tables import lines_frame
from tessera.plans.storage import filled_columns, store_tables
from tessera.plans.warehouse import Load
from tessera.sources.lines import LINE_TABLES


def _organizations(count):
    return [json.dumps({"resourceType": "Organization", "id": f"o{i}", "name": f"Site {i}"}) for i in range(count)]


def test_added_lines_are_seen(spark, tmp_path):
    for table in LINE_TABLES:
        lines_frame(spark, "Organization").write.parquet(f"{tmp_path}/{table}.parquet")
    lines = f"{tmp_path}/site_lines.parquet"
    lines_frame(spark, "Organization", *_organizations(1)).write.mode("append").parquet(lines)
    assert Load.from_folder(spark, str(tmp_path)).table("organization").count() == 1
    assert Load.from_folder(spark, str(tmp_path)) is Load.from_folder(spark, str(tmp_path))
    lines_frame(spark, "Organization", *_organizations(5)).write.mode("overwrite").parquet(lines)
    assert Load.from_folder(spark, str(tmp_path)).table("organization").count() == 5
