"""CLI entry point for ``python -m changeflow`` and ``spark-submit``."""

from changeflow.cli import main

if __name__ == "__main__":
    main()
