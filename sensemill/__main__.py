"""CLI entry point for ``python -m sensemill`` and ``spark-submit``."""

from sensemill.cli import main

if __name__ == "__main__":
    main()
