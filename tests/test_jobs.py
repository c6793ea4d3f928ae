"""Job entry points forward report parameters, and the command line reads them."""

from __future__ import annotations

from epitrend import jobs
from epitrend.__main__ import available_jobs, parse_param


def test_parameters_pass_through(spark, sf001):
    ranked = jobs.month_cfr_ranking(spark, sf001, month="5-2021", min_cfr=0.05).collect()
    assert all(r.cfr > 0.05 for r in ranked)
    assert len(jobs.top_countries_by_deaths(spark, sf001, n=2).collect()) == 2
    every = jobs.top_countries_by_deaths(spark, sf001, n=None).count()
    assert every == jobs.location_peaks(spark, sf001).select("CountryOrRegion").distinct().count()
    by_time = jobs.monthly_new_cases(spark, sf001, order="time").collect()
    assert any(r.NewCases is not None and r.NewCases < 0 for r in by_time) or len(by_time) > 1


def test_command_line_parameters():
    assert parse_param("month=5-2021") == ("month", "5-2021")
    assert parse_param("min_cfr=0.02") == ("min_cfr", 0.02)
    assert parse_param("n=None") == ("n", None)
    assert {"world_monthly_cfr", "month_cfr_ranking", "clean_observations"} <= set(available_jobs())


def test_command_line_writes_parquet(spark, sf001, workdir):
    from epitrend.__main__ import main

    out = str(workdir / "top")
    main(["top_countries_by_deaths", sf001, "--param", "n=3", "--out", out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.top_countries_by_deaths(spark, sf001, n=3).collect())


def test_command_line_shows_the_tables_read_together(spark, sf001, capsys):
    from epitrend.__main__ import SHOWN_WITH, main

    for job, others in SHOWN_WITH.items():
        main([job, sf001])
        shown = capsys.readouterr().out
        tables = [getattr(jobs, job)(spark, sf001)]
        tables += [getattr(jobs, name)(spark, sf001, **settings) for name, settings in others.items()]
        for table in tables:
            assert all(column in shown for column in table.columns)
        assert shown.count("+\n|") >= len(tables)
