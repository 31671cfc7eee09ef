"""Run one named query and store its result as Parquet.

    python -m shoplog QUERY TABLES_DIR OUTPUT_DIR [--checkpoint-dir DIR]

TABLES_DIR holds behavior_log, behavior_lines, detail_prior, late_events and
quality_reports as Parquet files; OUTPUT_DIR receives the query's rows.
"""

from __future__ import annotations

import argparse
import inspect

from shoplog.plans import queries
from shoplog.session import build_session

_HELPERS = {"table", "raw_log", "landed_lines", "prior_detail", "late_arrivals", "gate_reports",
            "windowed_log", "detail_population"}


def query_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and name not in _HELPERS
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", choices=query_names())
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args()
    spark = build_session(f"shoplog-{args.query}", args.checkpoint_dir)
    result = getattr(queries, args.query)(spark, args.tables_dir)
    result.write.mode("overwrite").parquet(args.output_dir)
    spark.stop()


if __name__ == "__main__":
    main()
