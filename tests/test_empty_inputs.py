"""Every job over raw tables that hold no rows: empty or one-row results, no errors,
except the refreshes that must refuse to overwrite gold tables from zero deals."""

from __future__ import annotations

import pytest

from leadflow.cli import jobs
from leadflow.schemas import RAW_SCHEMAS

REFUSE_ON_NO_DEALS = {"medallion_full_refresh", "deal_api_gold_refresh"}


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_raw")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_over_empty_tables(spark, empty_folder, name):
    job = jobs()[name]
    if name in REFUSE_ON_NO_DEALS:
        with pytest.raises(RuntimeError):
            job(spark, empty_folder)
        return
    rows = job(spark, empty_folder).collect()
    # Empty, or the fixed rows of a one-row KPI, a count per table or a check per table.
    assert len(rows) <= 20
