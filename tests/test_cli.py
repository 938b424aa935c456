"""The command-line entry: job listing and running a job into a parquet folder."""

from __future__ import annotations

from tabaudit.__main__ import main


def test_run_a_job_to_parquet(spark, sf001, scratch):
    out = f"{scratch}/board"
    assert main(["qb_leaderboard_completion", sf001, "--output", out], spark=spark) == 0
    written = spark.read.parquet(out)
    from tabaudit.plans import players

    expected = players.qb_leaderboard_completion(spark, sf001)
    assert written.columns == expected.columns
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_show_prints_rows(spark, sf001, capsys):
    assert main(["air_date_counts", sf001, "--show", "3"], spark=spark) == 0
    out = capsys.readouterr().out
    assert "reading_date" in out and "only showing top 3 rows" in out
