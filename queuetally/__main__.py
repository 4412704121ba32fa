"""CLI entry point for ``python -m queuetally`` and ``spark-submit``."""

from queuetally.cli import main

if __name__ == "__main__":
    main()
