"""Command line: list the jobs, or run one and write its result.

    python -m rainmill list
    python -m rainmill run usage_totals --base /data/irrigation --out /reports/usage \
        --param as_of="2026-10-31 00:00:00" --format parquet
"""

from __future__ import annotations

import argparse
import inspect

from rainmill.catalog import describe, jobs
from rainmill.session import build_session


def _value(fn, key: str, text: str):
    default = inspect.signature(fn).parameters[key].default
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    return None if text.lower() == "none" else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rainmill")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder holding the stored tables")
    run.add_argument("--out", required=True, help="where to write the result (must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--param", action="append", default=[], help="name=value")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name in catalog:
            print(f"{name:36s} {describe(name)}")
        return
    fn = catalog[args.job]
    params = {}
    for item in args.param:
        key, _, text = item.partition("=")
        params[key] = _value(fn, key, text)
    spark = build_session(f"rainmill-{args.job}", master=args.master)
    result = fn(spark, args.base, **params)
    writer = result.write.format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)


if __name__ == "__main__":
    main()
