"""Entry point for ``python -m vitalstream``. This file can also be passed to ``spark-submit``."""

from vitalstream.cli import main

if __name__ == "__main__":
    main()
