"""Run one job over a folder of raw tables and write or show its result.

    python -m encore.cli JOB INPUT_DIR [--out PATH] [--master local[8]]
"""

from __future__ import annotations

import argparse

from encore.jobs import JOBS
from encore.session import get_session


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("input_dir")
    ap.add_argument("--out", help="write the result here as Parquet instead of showing it")
    ap.add_argument("--master")
    args = ap.parse_args(argv)
    spark = get_session(f"encore-{args.job}", args.master)
    df = JOBS[args.job](spark, args.input_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
