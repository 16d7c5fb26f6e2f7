"""Command line: run one job over a data folder.

    python -m hidrored <job> <data_dir> [--param name=value ...] [--show N | --output PATH]

``<job>`` is ``module.function`` under ``hidrored.plans`` or ``hidrored.streaming``
(for example ``master.build_master`` or ``feeds.stream_zone_consumption``).
Parameters are passed as keyword arguments; numbers are converted, and
comma-separated numbers become lists (``--param capacidades=0.25,0.5``).
``--output`` writes the result as Parquet to a new folder (it never
overwrites); otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from hidrored.session import build_session

PACKAGES = ("hidrored.plans", "hidrored.streaming")


def _value(text: str):
    parts = text.split(",")
    try:
        nums = [float(p) if any(c in p for c in ".eE") else int(p) for p in parts]
    except ValueError:
        return text
    return nums if len(nums) > 1 else nums[0]


def _job(name: str):
    module, _, func = name.rpartition(".")
    for package in PACKAGES:
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, func):
            return getattr(mod, func)
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hidrored", description="Run one water-network job.")
    parser.add_argument("job", help="module.function, e.g. master.build_master")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--param", action="append", default=[], help="name=value keyword argument")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    kwargs = {}
    for item in args.param:
        key, _, value = item.partition("=")
        kwargs[key] = _value(value)
    spark = build_session(master=args.master)
    result = _job(args.job)(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
