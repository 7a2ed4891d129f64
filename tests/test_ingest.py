import pytest

from ledgerflow.plans import ingest
from ledgerflow.sources import bronze
from tests.conftest import sf_dir
from tests.oracle import assert_matches


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", [
    ("csv_landing_roundtrip", ingest.csv_landing_roundtrip, ingest.CSV_LANDING_ROUNDTRIP_SQL),
    ("bronze_append", ingest.bronze_append, ingest.BRONZE_APPEND_SQL),
], ids=["csv_landing_roundtrip", "bronze_append"])
def test_matches_sql(spark, scale, name, query, sql):
    d = sf_dir(scale)
    assert_matches(query(spark, d), sql, d)


def test_a_large_batch_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bronze, "TASK_ROWS", 100)
    rows = spark.range(1050).selectExpr("id", "if(id < 1000, 1, 2) AS batch_no")
    path = str(tmp_path / "ledger")
    # Spark would merge partitions as small as these into one task.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        assert bronze.append_batches(rows, path) == [1, 2] and bronze.append_batches(rows, path) == []
    finally:
        spark.conf.unset(merging)
    assert len(list(tmp_path.glob("ledger/batch_no=1/*.parquet"))) > 1
    assert sorted(r.id for r in bronze.read_batches(spark, path).collect()) == list(range(1050))
