"""``python -m milkshed.llm COMMAND DATA``: run one corpus operator on the tables in a directory."""

import sys

from milkshed.cli import main
from milkshed.llm.queries import COMMANDS

if __name__ == "__main__":
    sys.exit(main(jobs=COMMANDS))
