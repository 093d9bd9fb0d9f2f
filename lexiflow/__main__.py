"""``python -m lexiflow FOLDER PATTERNS STOPS OUT``: the top words of a folder's files, written as word/count files.

With ``spark-submit``, pass the path of this file in place of ``-m lexiflow``.
"""

from __future__ import annotations

import argparse

from lexiflow.plans.text_reports import folder_report
from lexiflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lexiflow", description="Top words of every text file in a folder and of all together.")
    parser.add_argument("folder", help="folder with .txt files")
    parser.add_argument("patterns", help="file with one regular expression a line; matches become spaces")
    parser.add_argument("stops", help="file with one word a line to leave out")
    parser.add_argument("out", help="new folder for the word/count files")
    parser.add_argument("-k", type=int, default=100, help="words per list (default: 100)")
    args = parser.parse_args(argv)
    folder_report(build_session(), args.folder, args.patterns, args.stops, args.out, args.k)


if __name__ == "__main__":
    main()
