"""Run one job from the command line.

    python -m hostelry <job> <base_dir> [--show N] [--out PATH] [--local CORES]

``<job>`` is the name of a job function in ``hostelry.plans`` (for example
``stays_per_room`` or ``rooms_by_arrival_year``); ``<base_dir>`` holds the
tables as ``<name>.parquet``.  The result is shown, or written as Parquet to
``--out``.  Without ``--local`` the job runs on the session that
``spark-submit`` configured.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from hostelry.plans import (analytics, bookings, buckets, changes, documents, exports, forecast, generate, graph, invoices, model, persons,
                            rebuild, reports, search_index, stays, stored, streams, text)

MODULES = (stays, bookings, buckets, graph, text, search_index, documents, exports, invoices, reports, forecast, analytics, model, generate, persons, rebuild,
           stored, changes, streams)


def jobs() -> dict:
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "base_dir"] and returns_frame:
                out[name] = fn
    return out


def main(argv=None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="hostelry", description="Run one hotel analytics job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("base_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--local", help="run on a local session with this many cores")
    args = parser.parse_args(argv)
    if args.local:
        from hostelry.session import local_session

        spark = local_session(cores=args.local)
    else:
        spark = SparkSession.builder.getOrCreate()
    df = known[args.job](spark, args.base_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
