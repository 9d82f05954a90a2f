"""The command line: ``python -m matchlake.llm NAME DATA_DIR [--save FOLDER]`` runs one of ``queries.COMMANDS``."""

import argparse

from matchlake.llm.queries import COMMANDS
from matchlake.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="matchlake.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for function in COMMANDS:
        subparser = subparsers.add_parser(
            function.__name__, help=function.__doc__, description=function.__doc__
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(function=function)
    args = parser.parse_args()
    result_df = args.function(build_session(), args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
