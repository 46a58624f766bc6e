"""Run one monitoring job over a folder of tables.

    python -m vigil <job> <data_dir> [--out PATH] [--format parquet|csv|json] [--master URL]
    python -m vigil --list

The job's result is written to ``--out`` (or shown when no path is given).
"""

from __future__ import annotations

import argparse
import sys

from vigil.plans import (
    compliance_jobs,
    drift_jobs,
    fairness_jobs,
    governance_jobs,
    log_jobs,
    model_jobs,
    monitoring_jobs,
    performance_jobs,
    screening_jobs,
    stream_jobs,
)

FAMILIES = (
    log_jobs,
    fairness_jobs,
    performance_jobs,
    drift_jobs,
    screening_jobs,
    compliance_jobs,
    governance_jobs,
    model_jobs,
    stream_jobs,
    monitoring_jobs,
)


def jobs() -> dict:
    """Public job functions of every family, by name."""
    found = {}
    for module in FAMILIES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and code is not None
                and code.co_varnames[:2] == ("spark", "data_dir")
                and str(getattr(fn, "__annotations__", {}).get("return")) == "DataFrame"
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vigil", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; choose from: {', '.join(sorted(available))}")
    from vigil.session import build_session

    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
