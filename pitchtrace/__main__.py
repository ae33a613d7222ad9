"""CLI entry point for ``python -m pitchtrace`` and ``spark-submit``."""

from pitchtrace.cli import main

if __name__ == "__main__":
    main()
