"""The command-line runner writes a job's result."""

from starmart.__main__ import available_jobs, main


def test_cli_writes_result(spark, small_dir, scratch):
    assert "fact_user" in available_jobs() and "build_warehouse" in available_jobs()
    main(["city_rollup", small_dir, "--output", f"{scratch}/city"])
    written = spark.read.parquet(f"{scratch}/city")
    assert written.columns == ["city_key", "spellings", "businesses"]
    assert written.count() > 0


def test_cli_rejects_unknown_job(small_dir):
    import pytest
    with pytest.raises(SystemExit):
        main(["no_such_job", small_dir])
