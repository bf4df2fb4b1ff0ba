"""Run one job from the command line and write its result.

    spark-submit --py-files streamlens.zip streamlens/cli.py sensors.sensor_alerts \\
        hdfs:///landing/tables --out hdfs:///reports/sensor_alerts

or, on one machine, ``python -m streamlens.cli votes.vote_leaderboard /data/tables``.

JOB is ``<module>.<function>`` under `streamlens.jobs` (for example
``votes.vote_leaderboard``). The result is written as Parquet to ``--out``
(replacing it), or shown when no output is given.
"""

from __future__ import annotations

import argparse
import importlib

from streamlens.session import build_session


def resolve(job: str):
    module_name, _, function = job.rpartition(".")
    if not module_name:
        raise SystemExit("JOB must look like <module>.<function>, e.g. sensors.sensor_alerts")
    module = importlib.import_module(f"streamlens.jobs.{module_name}")
    try:
        return getattr(module, function)
    except AttributeError:
        raise SystemExit(f"no job {function!r} in streamlens.jobs.{module_name}") from None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="streamlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under streamlens.jobs")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (replaces it)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
