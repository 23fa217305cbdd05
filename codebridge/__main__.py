"""Command line: publish the crosswalk tables from a folder of inputs.

    python -m codebridge publish <inputs_dir> <out_dir> [--master local[8]]
    python -m codebridge export <inputs_dir> <out_dir>

``publish`` writes the three tables as Parquet and prints the rows written per
table; ``export`` writes them as headed UTF-8 comma-separated text.
"""

from __future__ import annotations

import argparse

from codebridge.plans import publish
from codebridge.session import build_session
from codebridge.workspace import without_leftovers


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="codebridge", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["publish", "export"])
    parser.add_argument("inputs_dir", help="folder holding <table>.parquet for the seven classification inputs")
    parser.add_argument("out_dir", help="folder that gets the three tables as its next version")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with without_leftovers(spark):
        if args.command == "publish":
            publish.run_crosswalk_batch(spark, args.inputs_dir, args.out_dir).show(truncate=False)
        else:
            for name, path in publish.export_text_tables(spark, args.inputs_dir, args.out_dir).items():
                print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
