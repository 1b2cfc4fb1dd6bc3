"""CLI entry point for ``python -m wellcycle`` and ``spark-submit``."""

from wellcycle.cli import main

if __name__ == "__main__":
    main()
