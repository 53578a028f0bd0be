from fxspark import jobs
from fxspark.__main__ import JOB_NAMES, main


def test_cli_lists_every_job(capsys):
    assert main(["jobs"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(JOB_NAMES)
    assert {"daily_report", "momentum_leaderboard", "replay_feed_rates", "report_rank_moves"} <= listed


def test_cli_runs_a_job_into_parquet(spark, small_tables, tmp_path):
    out = str(tmp_path / "leaders")
    assert main(["run", "momentum_leaderboard", "--tables", small_tables, "--out", out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.momentum_leaderboard(spark, small_tables).collect())
