"""Run one of the training-data jobs over a folder of Parquet tables."""

import argparse

from rubricate.llm.jobs import JOBS, document_tokens
from rubricate.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m rubricate.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--input", required=True, help="folder of tables")
    parser.add_argument("--output", required=True, help="new Parquet table")
    parser.add_argument(
        "--cache", dest="cache_folder", help="token counts to reuse and extend"
    )
    parser.add_argument("--tokenizer", help="a tokenizer's .json or .model file")
    args = parser.parse_args()
    options = {
        name: vars(args)[name]
        for name in ("cache_folder", "tokenizer")
        if vars(args)[name]
    }
    if options and JOBS[args.job] is not document_tokens:
        parser.error("--cache and --tokenizer belong to document_tokens")
    JOBS[args.job](build_session(), args.input, **options).write.parquet(args.output)


if __name__ == "__main__":
    main()
