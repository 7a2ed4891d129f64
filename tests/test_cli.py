import tempfile

from ledgerflow.__main__ import main
from tests.conftest import sf_dir


def test_cli_writes_a_job_result(spark):
    out = tempfile.mkdtemp(prefix="ledgerflow-cli-") + "/top"
    main(["gold.top_customers", sf_dir("sf0.001"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 5
    assert spark.read.parquet(out).columns == ["first_name", "last_name", "total_balance",
                                               "number_of_accounts"]


def test_cli_prints_a_job_result(spark, capsys):
    main(["reports.account_type_summary", sf_dir("sf0.001"), "--show", "3"])
    assert "account_type" in capsys.readouterr().out
