"""Run a named job or report over a folder of tables.

    python -m postpulse <name> <tables_dir> [--model PATH] [--out PATH] [--show N]

Jobs that use a saved sentiment model take its path from ``--model``.
Without ``--out`` the first rows are printed; with it the result is written as parquet.
``python -m postpulse --list`` prints the available names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from postpulse.plans import queries, reports, scoring, streams, training


def catalog() -> dict:
    """Every public function of the plans modules that takes (spark, tables_dir), or also a model_path."""
    found = {}
    for module in (queries, training, streams, reports, scoring):
        for name, fn in inspect.getmembers(module, callable):
            if name.startswith("_") or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params in (["spark", "tables_dir"], ["spark", "tables_dir", "model_path"]):
                found[name.removesuffix("_query")] = fn
    for name in ("strip_mentions", "strip_urls", "unmark_hashtags", "strip_retweet_marker",
                 "collapse_whitespace", "strip_emoji", "clean_live_text", "clean_training_text"):
        found[name] = getattr(queries, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postpulse", description=__doc__.split("\n")[0])
    parser.add_argument("name", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--model")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = catalog()
    if args.list or not args.name:
        print("\n".join(sorted(jobs)))
        return 0
    if args.name not in jobs or not args.tables_dir:
        parser.error(f"unknown name {args.name!r} or missing tables_dir")
    job, arguments = jobs[args.name], [args.tables_dir]
    if "model_path" in inspect.signature(job).parameters:
        if not args.model:
            parser.error(f"{args.name} needs --model, the path of a saved model")
        arguments.append(args.model)
    from postpulse.session import build_session

    spark = build_session()
    result = job(spark, *arguments)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
