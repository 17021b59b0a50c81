"""CLI entry point for ``python -m salesmill`` and ``spark-submit``."""

from salesmill.cli import main

if __name__ == "__main__":
    main()
