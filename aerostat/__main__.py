"""Command line: ``python -m aerostat list`` or
``python -m aerostat run NAME --input FOLDER --output PATH [--format text|parquet]``.

``text`` writes one tab-separated line per row into a new folder (it fails if
the folder exists); ``parquet`` writes a Parquet table.
"""

from __future__ import annotations

import argparse

from aerostat.catalog import analyses


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aerostat")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name")
    run.add_argument("--input", required=True, help="folder holding the delivered tables")
    run.add_argument("--output", required=True, help="new folder for the result")
    run.add_argument("--format", choices=["text", "parquet"], default="text")
    run.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    table = analyses()
    if args.command == "list":
        for name, fn in table.items():
            print(f"{name}\t{(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    from aerostat.session import build_session
    from aerostat.sources.sinks import write_report, write_table

    spark = build_session(f"aerostat-{args.name}", master=args.master)
    result = table[args.name](spark, args.input)
    if args.format == "text":
        write_report(result, args.output, order_by=result.columns, single_file=False)
    else:
        write_table(result, args.output)


if __name__ == "__main__":
    main()
